"""Deleting repeated runs of lines, found by winnowing over line hashes. Only built-in functions are used.

A *window* is a stretch of ``min_lines`` lines, or a shorter one that has ``min_words`` words. Winnowing (Schleimer,
Wilkerson and Aiken, 2003) selects the least line hash of every window as a fingerprint, so two occurrences of a
run that is long enough to delete are certain to share one. Positions are joined on their fingerprints, and each
match is extended to the left and the right, as far as the windows around it reach.

Matches are never listed in pairs. The extensions are hashed, and every occurrence is held against the earliest
one that extends alike. A line that a third of all documents have therefore costs one row per occurrence, and it
cannot hide a run that only two of them share.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.names import quoted
from farebox.llm.joins import hint_shuffle_hash, salted_join
from farebox.operators.frames import with_pushdown_barrier
from farebox.operators.salting import KEY_ROWS, count_key_rows
from farebox.workspace import ScratchDir, create_persistent_scratch_dir, scratch


@dataclass(frozen=True)
class RunThreshold:
    """A repeated run is deleted if it has ``min_lines`` non-blank lines or ``min_words`` words."""

    min_lines: int = 3
    min_words: int = 50

    def __post_init__(self) -> None:
        if min(self.min_lines, self.min_words) < 1:
            raise ValueError("A run needs at least one line and one word")

    @property
    def window_lines(self) -> int:
        """The longest window. It has two lines at least, so that the windows of a run overlap."""
        return max(self.min_lines, 2)


def remove_repeated_lines(
    docs: DataFrame, length: RunThreshold = RunThreshold()
) -> DataFrame:
    """Delete from ``text`` every run of lines that occurred before, and count them in ``n_lines_removed``.

    Earlier means in a document with a smaller ``doc_id``, or starting higher up in the same one. Lines are compared
    by a 64-bit hash, without the blanks around them. Blank lines do not interrupt a run, and go with it.

    Every row comes back once. Null and empty texts, and rows without an id, are unchanged. Rows that are equal in
    id and text count as one document, and different texts under one id are ordered by their hashes. Other columns
    pass through, except that an ``n_lines_removed`` is replaced.
    """
    others = [name for name in docs.columns if name.lower() != "n_lines_removed"]
    return _strip_repeated_runs(docs, length).select(
        *map(_restore_column, others), "n_lines_removed"
    )


def keep_unrepeated_lines(
    docs: DataFrame, length: RunThreshold = RunThreshold()
) -> DataFrame:
    """Delete runs as ``remove_repeated_lines`` does, add no column, and drop the documents that lose all their text."""
    left = _strip_repeated_runs(docs, length).filter(
        (F.col("n_lines_removed") == 0) | F.col("text").rlike(r"\S")
    )
    return left.select(*map(_restore_column, docs.columns))


def _restore_column(name: str) -> Column:
    return (F.col("text") if name.lower() == "text" else F.col("row")[name]).alias(name)


def _strip_repeated_runs(docs: DataFrame, length: RunThreshold) -> DataFrame:
    """Return the shortened ``text`` and ``n_lines_removed``, with all other columns packed into ``row``."""
    others = [quoted(name) for name in docs.columns if name.lower() != "text"]
    rows = docs.select(
        "doc_id",
        F.xxhash64("text").alias("version"),
        "text",
        F.struct(*others).alias("row"),
    )
    with scratch(docs.sparkSession) as work:
        positions = work.keep(
            _select_fingerprint_positions(rows.filter("doc_id IS NOT NULL"), length)
        )
        extended = work.keep(
            _extend_matches(_find_fingerprint_matches(positions, work), length)
        )
        doomed = create_persistent_scratch_dir(docs.sparkSession).keep(
            _find_duplicate_lines(extended, work)
        )
    joined = rows.join(hint_shuffle_hash(doomed), ["doc_id", "version"], "left")
    split = with_pushdown_barrier(
        joined, "lines", F.when(F.isnotnull("doomed"), F.split("text", "\n"))
    )
    staying = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "doomed")
    shortened = F.array_join(
        F.transform(staying, lambda number: F.get("lines", number)), "\n"
    )
    removed = F.coalesce(F.array_size("doomed"), F.lit(0))
    return split.select(
        "row",
        F.coalesce(shortened, "text").alias("text"),
        removed.alias("n_lines_removed"),
    )


def _select_fingerprint_positions(rows: DataFrame, length: RunThreshold) -> DataFrame:
    """Winnow each document. A selected line comes with the lines ``around`` it that share a window with it."""

    def described(line: Column, number: Column) -> Column:
        words = F.when(line == "", 0).otherwise(
            F.size(F.split(line, r"\s+", length.min_words))
        )
        return F.struct(
            F.xxhash64(line).alias("hash"), number.alias("number"), words.alias("words")
        )

    def position(place: Column) -> Column:
        first = F.greatest(place - length.window_lines + 1, F.lit(0))
        around = F.slice("lines", first + 1, place - first + length.window_lines)
        return F.struct(
            place.alias("place"),
            F.get("lines", place).hash.alias("fingerprint"),
            around.alias("around"),
        )

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))
    )
    filled = F.filter(F.transform(trimmed, described), lambda line: line.words > 0)
    lines = with_pushdown_barrier(
        rows,
        "lines",
        F.transform(filled, lambda line, place: line.withField("place", place)),
    )
    minima = F.array_distinct(
        F.transform(
            _sliding_windows(F.col("lines"), length),
            lambda window: F.array_min(window).place,
        )
    )
    # Positions are cut out before they become rows, or each row would carry a copy of all the document's lines.
    return lines.select("doc_id", "version", F.inline(F.transform(minima, position)))


def _sliding_windows(lines: Column, length: RunThreshold) -> Column:
    """List the windows of an array of lines."""

    def ending_at(_: Column, last: Column) -> Column:
        sizes = F.sequence(F.lit(1), F.least(last + 1, F.lit(length.window_lines)))
        return F.transform(sizes, lambda size: F.slice(lines, last - size + 2, size))

    def long_enough(stretch: Column) -> Column:
        words = F.aggregate(stretch, F.lit(0), lambda total, line: total + line.words)
        return (F.size(stretch) >= length.min_lines) | (words >= length.min_words)

    return F.filter(F.flatten(F.transform(lines, ending_at)), long_enough)


def _find_fingerprint_matches(positions: DataFrame, work: ScratchDir) -> DataFrame:
    """Keep the positions whose fingerprint was also selected elsewhere."""
    shared = work.keep(
        positions.groupBy("fingerprint")
        .agg(count_key_rows())
        .filter(F.col(KEY_ROWS) > 1)
    )
    return salted_join(positions, shared, "fingerprint", ["doc_id", "place"], work)


def _extend_matches(matches: DataFrame, length: RunThreshold) -> DataFrame:
    """Extend each match both ways into every window that selected it, and hash that ``run`` of lines."""
    own = F.filter(
        _sliding_windows(F.col("around"), length),
        lambda window: F.array_min(window).place == F.col("place"),
    )
    numbers = F.col("window.number")
    return matches.select("doc_id", "version", F.explode(own).alias("window")).select(
        F.xxhash64("window.hash").alias("run"),
        F.struct("doc_id", "version", F.array_min(numbers).alias("line")).alias(
            "start"
        ),
        F.array_max(numbers).alias("last_line"),
    )


def _find_duplicate_lines(extended: DataFrame, work: ScratchDir) -> DataFrame:
    """List per document the numbers of its ``doomed`` lines. Overlapping windows add up to whole runs."""
    origins = extended.groupBy("run").agg(
        F.min("start").alias("origin"), count_key_rows()
    )
    repeats = salted_join(
        extended, work.keep(origins.filter(F.col(KEY_ROWS) > 1)), "run", ["start"], work
    )
    lines = repeats.filter("start > origin").selectExpr(
        "start.*", "explode(sequence(start.line, last_line)) AS number"
    )
    return lines.groupBy("doc_id", "version").agg(
        F.collect_set("number").alias("doomed")
    )

"""Finding benchmark items inside documents by SimHash. Only built-in functions are used.

1. Windows of each item's size slide over every document, and each gets a 64-bit SimHash of its words
   (Charikar, 2002). Windows start at every fourth word and grow four words at a time, so all sizes share their
   sums. In exchange an item is indexed under each of its four alignments, trimmed to fit. A verbatim copy
   therefore always has a window at Hamming distance 0.
2. Fingerprints are cut into four blocks. Two fingerprints within ``radius`` differ in at most ``radius // 4``
   bits of some block, and the index lists every such variant of an item's blocks, so an equi-join finds them all
   (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
3. The words at the item's full length are cut out at each hit and compared with it on weighted shingles.

The search only scans the corpus: hits are verified where they are found, and only matches are shuffled. The index is
broadcast in parts of bounded size, one scan per part.
"""

import math
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.joins import hint_shuffle_hash
from farebox.operators.frames import union_all, with_pushdown_barrier
from farebox.operators.salting import KEY_ROWS, count_key_rows, salted_join
from farebox.workspace import ScratchDir, create_persistent_scratch_dir, scratch

PASSAGE_WORDS = 64

_WINDOW_STRIDE = 4
_NUM_BLOCKS = 4
_BLOCK_BITS = 16
_STARTS_PER_SEGMENT = 1024
_BYTE_LSB_MASK = 0x0101010101010101


@dataclass(frozen=True)
class DecontaminationConfig:
    """What counts as a leak, and how many rows of the index, about 50 bytes each, one broadcast may hold.

    Similarity is the share of a passage's shingle weight that the window has. A shingle weighs its inverse
    frequency among the passages, so the wording of a template counts for less than a question's own.

    The index finds every fingerprint within ``radius``, and most that lie just beyond it. Those up to ``slack`` bits
    further are verified too, which catches more edited items without a larger index.
    """

    shingle_words: int = 5
    min_similarity: float = 0.75
    radius: int = 7
    slack: int = 2
    max_index_rows: int = 2_000_000


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the best match of each ``doc_id`` and ``item_id``: ``similarity``, ``first_word`` and ``n_words``.

    Both tables have a ``text``. Words are runs of letters and digits in lower case, counted from 0. An item of more
    than ``PASSAGE_WORDS`` words is cut into even passages, any of which is a leak. Of equally good matches the first
    is reported.

    Null and empty texts match nothing, and neither do items shorter than a shingle or than four words, which clean
    text contains by chance. Repeated rows change no match, and a null id is reported like any other. Further columns
    are ignored.
    """
    texts = docs.select("doc_id", "text")
    with scratch(docs.sparkSession) as work:
        passages = _build_passages(benchmark, rules, work)
        count, lengths = passages.agg(
            F.count("*"), F.collect_set(F.size("words"))
        ).first()
        grid = _Grid.for_lengths(lengths or [_WINDOW_STRIDE])
        parts = max(
            1,
            math.ceil(
                count
                * grid.stride
                * _NUM_BLOCKS
                * len(_bit_flip_masks(rules))
                / rules.max_index_rows
            ),
        )
        found = union_all(
            work.keep(
                _find_passage_matches(
                    texts,
                    passages.filter(
                        F.pmod(F.xxhash64("passage"), F.lit(parts)) == part
                    ),
                    grid,
                    rules,
                )
            )
            for part in range(parts)
        )
        best = F.max(
            F.struct("similarity", -F.col("first_word"), "first_word", "n_words")
        ).alias("best")
        leaks = found.groupBy("doc_id", "item_id").agg(best)
        reported = leaks.select(
            "doc_id", "item_id", "best.similarity", "best.first_word", "best.n_words"
        )
        return create_persistent_scratch_dir(docs.sparkSession).keep(reported)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Keep, with all their columns, the rows whose ``text`` has no leak.

    Each row is judged on its own text, so a clean one stays even if its id is null or is that of a leaking row.
    """
    version = F.struct(
        docs["doc_id"].alias("id"), F.xxhash64(docs["text"]).alias("hash")
    )
    leaks = find_leaks(
        docs.select(version.alias("doc_id"), "text"), benchmark, rules
    ).select("doc_id")
    return docs.join(hint_shuffle_hash(leaks), version == leaks["doc_id"], "left_anti")


@dataclass(frozen=True)
class _Grid:
    """The distance between the starts of windows, and the window sizes that some passage needs."""

    stride: int
    sizes: list[int]

    @staticmethod
    def for_lengths(lengths: list[int]) -> "_Grid":
        stride = min(_WINDOW_STRIDE, min(lengths) - _WINDOW_STRIDE + 1)
        return _Grid(
            stride,
            sorted(
                {
                    (length - stride + 1) // _WINDOW_STRIDE * _WINDOW_STRIDE
                    for length in lengths
                }
            ),
        )

    def fits(self, size: Column, length: Column) -> Column:
        """Test whether ``size`` is the greatest that lies inside a passage of ``length`` in every alignment."""
        return (length - self.stride + 1 - size).between(0, _WINDOW_STRIDE - 1)


def _with_word_hashes(rows: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0)
    return with_pushdown_barrier(
        rows, "words", F.transform(words, lambda word: F.xxhash64(word))
    ).drop("text")


def _shingles(words: str, rules: DecontaminationConfig) -> Column:
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(words) - rules.shingle_words + 1, F.lit(1))
    )
    return F.array_distinct(
        F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start, rules.shingle_words))
        )
    )


def _build_passages(
    benchmark: DataFrame, rules: DecontaminationConfig, work: ScratchDir
) -> DataFrame:
    """Store each ``passage`` of the benchmark with its ``item_id``, its ``words`` and its ``weighted`` shingles."""
    items = _with_word_hashes(benchmark.select("item_id", "text").distinct())
    length = F.size("words").cast("long")
    count = F.ceil(length / PASSAGE_WORDS)

    def passage(number: Column) -> Column:
        start = F.floor(length * (number - 1) / count)
        end = F.floor(length * number / count)
        return F.slice("words", start + 1, end - start)

    long_enough = items.filter(length >= max(rules.shingle_words, _WINDOW_STRIDE))
    cut = long_enough.select(
        "item_id",
        F.explode(F.transform(F.sequence(F.lit(1), count), passage)).alias("words"),
    )
    passages = work.keep(cut.withColumn("passage", F.monotonically_increasing_id()))
    shingles = passages.select(
        "passage", F.explode(_shingles("words", rules)).alias("shingle")
    )
    spread = work.keep(shingles.groupBy("shingle").agg(count_key_rows()))
    weights = spread.withColumn("weight", F.log1p(passages.count() / F.col(KEY_ROWS)))
    listed = F.sort_array(F.collect_list(F.struct("shingle", "weight"))).alias(
        "weighted"
    )
    weighted = (
        salted_join(shingles, weights, "shingle", ["passage"], work)
        .groupBy("passage")
        .agg(listed)
    )
    return work.keep(passages.join(weighted, "passage"))


def _find_passage_matches(
    texts: DataFrame, passages: DataFrame, grid: _Grid, rules: DecontaminationConfig
) -> DataFrame:
    """Scan all texts for a set of passages that is small enough to broadcast. A match may be listed repeatedly."""
    probes = _with_block_keys(
        _with_fingerprints(_explode_window_starts(texts, grid), grid)
    )
    hits = probes.join(F.broadcast(_index(passages, grid, rules)), "key").filter(
        _is_first_matching_block(rules)
    )
    first = F.greatest(F.col("start") - F.col("alignment"), F.lit(0))
    candidates = hits.select(
        "doc_id",
        "passage",
        (F.col("base") + first).alias("first_word"),
        F.slice("words", first + 1, F.col("length")).alias("window"),
    )
    compared = with_pushdown_barrier(candidates, "present", _shingles("window", rules))

    def weight(shingles: Column) -> Column:
        return F.aggregate(
            shingles, F.lit(0.0), lambda total, entry: total + entry.weight
        )

    shared = F.filter(
        "weighted", lambda entry: F.array_contains("present", entry.shingle)
    )
    similarity = F.round(weight(shared) / weight(F.col("weighted")), 9)
    scored = with_pushdown_barrier(
        compared.join(F.broadcast(passages), "passage"), "similarity", similarity
    )
    matches = scored.filter(F.col("similarity") >= rules.min_similarity)
    return matches.select(
        "doc_id",
        "item_id",
        "similarity",
        "first_word",
        F.size("window").alias("n_words"),
    )


def _is_first_matching_block(rules: DecontaminationConfig) -> Column:
    """Test whether ``fingerprint`` is near ``wanted``, and ``block`` is the first in which the index joins the two."""
    difference = F.col("fingerprint").bitwiseXOR(F.col("wanted"))
    joining = [
        F.when(
            F.bit_count(_extract_block_bits(difference, block))
            <= rules.radius // _NUM_BLOCKS,
            block,
        )
        for block in range(_NUM_BLOCKS)
    ]
    return (F.bit_count(difference) <= rules.radius + rules.slack) & (
        F.col("block") == F.coalesce(*joining)
    )


def _explode_window_starts(texts: DataFrame, grid: _Grid) -> DataFrame:
    """List each ``start`` within ``words``, an overlapping segment of the text that begins at word ``base``."""
    span = _STARTS_PER_SEGMENT * grid.stride
    documents = _with_word_hashes(texts).filter(F.size("words") > 0)
    origins = documents.selectExpr(
        "*", f"explode(sequence(0, size(words) - 1, {span})) AS origin"
    )
    segments = origins.selectExpr(
        "*", f"least(origin, {_WINDOW_STRIDE}) AS margin"
    ).selectExpr(
        "doc_id",
        "origin - margin AS base",
        f"slice(words, origin - margin + 1, margin + {span + PASSAGE_WORDS}) AS segment",
        f"sequence(margin, margin + least(size(words) - origin, {span}) - 1, {grid.stride}) AS starts",
    )
    return segments.selectExpr(
        "doc_id", "base", "segment AS words", "explode_outer(starts) AS start"
    )


def _index(passages: DataFrame, grid: _Grid, rules: DecontaminationConfig) -> DataFrame:
    """List the ``wanted`` fingerprint of each passage and alignment under every ``key`` that must find it."""
    aligned = passages.selectExpr(
        "passage", "words", f"explode(sequence(0, {grid.stride - 1})) AS start"
    )
    windows = _with_fingerprints(aligned, grid).filter(
        grid.fits(F.col("size"), F.size("words"))
    )
    variants = _with_block_keys(windows).withColumn(
        "flip", F.explode(F.lit(_bit_flip_masks(rules)))
    )
    return variants.selectExpr(
        "key ^ flip AS key",
        "passage",
        "start AS alignment",
        "size(words) AS length",
        "fingerprint AS wanted",
    )


def _bit_flip_masks(rules: DecontaminationConfig) -> list[int]:
    """List the bit masks by which the closest blocks of two fingerprints within the radius can differ."""
    counts = range(rules.radius // _NUM_BLOCKS + 1)
    return [
        sum(1 << bit for bit in bits)
        for count in counts
        for bits in combinations(range(_BLOCK_BITS), count)
    ]


def _with_fingerprints(starts: DataFrame, grid: _Grid) -> DataFrame:
    """Repeat each row for every window ``size``, with the ``fingerprint`` of that many ``words`` from ``start`` on.

    The 64 vote counters are the bytes of eight longs, so a word is added in eight steps. A bias lifts the counters
    that have a majority to 64 or more, which sets their bit 6. Each size ends in a generator, which keeps the
    generated methods small enough for the JVM to compile.
    """
    ones = _BYTE_LSB_MASK
    rows = starts.selectExpr("*", *[f"0L AS votes{bit}" for bit in range(8)])
    kept = list(starts.columns)
    for size in range(_WINDOW_STRIDE, grid.sizes[-1] + 1, _WINDOW_STRIDE):
        places = range(size - _WINDOW_STRIDE, size)
        words = [
            f"coalesce(get(words, start + {place}), 0L) AS word{place}"
            for place in places
        ]
        added = [
            " + ".join(f"((word{place} >>> {bit}) & {ones}L)" for place in places)
            for bit in range(8)
        ]
        votes = [f"votes{bit} + {added[bit]} AS votes{bit}" for bit in range(8)]
        bias = (63 - size // 2) * ones
        majority = " | ".join(
            f"((((votes{bit} + {bias}L) >>> 6) & {ones}L) << {bit})" for bit in range(8)
        )
        counted = rows.selectExpr("*", *words).selectExpr(*kept, *votes)
        rows = with_pushdown_barrier(counted, f"simhash{size}", F.expr(majority))
        kept.append(f"simhash{size}")
    wanted = F.array(*[f"simhash{size}" for size in grid.sizes])
    listed = rows.select(
        *starts.columns, F.posexplode(wanted).alias("size", "fingerprint")
    )
    return listed.withColumn("size", F.get(F.lit(grid.sizes), F.col("size")))


def _with_block_keys(windows: DataFrame) -> DataFrame:
    """Repeat each window per ``block``, with a ``key`` made of its size, the block's number and the block's bits."""

    def key(block: int) -> Column:
        return F.shiftleft(
            F.col("size") * _NUM_BLOCKS + block, _BLOCK_BITS
        ) + _extract_block_bits(F.col("fingerprint"), block)

    return windows.select(
        "*", F.posexplode(F.array(*map(key, range(_NUM_BLOCKS)))).alias("block", "key")
    )


def _extract_block_bits(fingerprint: Column, block: int) -> Column:
    return F.shiftrightunsigned(fingerprint, block * _BLOCK_BITS).bitwiseAND(
        2**_BLOCK_BITS - 1
    )

"""Reconstruct conversation threads from messages that quote each other, as in email and forum archives.

Each message is parsed into its unquoted text and its nested levels of ``>`` quotes. Passages at every level are
normalized and hashed, and each quoted passage is joined to the latest earlier message that contains it unquoted. The
parent is the message that accounts for most of the outermost matched quote level. Following the parent links yields
conversations, which are output in reply order with the quotes removed.

Message ids must increase over time. They are split into range buckets of similar size, and windows over a passage or
conversation run per bucket, so a common greeting or a very large thread does not cause partition skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.joins import salted_lookup
from farebox.operators.dedup import deduplicate_by_min
from farebox.operators.frames import with_pushdown_barrier
from farebox.operators.ordering import with_range_bucket
from farebox.workspace import ScratchDir, create_persistent_scratch_dir, scratch

_QUOTE_PREFIX_PATTERN = r"^[ \t]*>[> \t]*"
# Matches the attribution line that email clients put before a quote, in English, French, German and Spanish.
_ATTRIBUTION_PATTERN = r"(?i)^(on\b.*\bwrote|le\b.* a écrit|am\b.*\bschrieb\b.*|el\b.* escribió|\S+( \S+){0,3} wrote)\s*:\s*$"
_SENTENCE_END_PATTERN = r"[.!?]\s"


def link_replies(messages: DataFrame, min_sentence_chars: int = 12) -> DataFrame:
    """Return ``message_id``, ``conversation_id``, ``parent_id``, ``depth``, ``role`` and the unquoted ``text``.

    ``messages`` has an integer ``message_id``, ``role`` and ``text``; other columns are ignored. Quotes still match if
    they are rewrapped, differ in case or punctuation, or include only some sentences, provided those have at least
    ``min_sentence_chars`` letters and digits. If the quoted message is missing, the next quote level links the reply
    to that message's parent instead. Ties go to the latest message. ``conversation_id`` is the id of the root message,
    whose ``depth`` is 0.

    Null text is treated as empty, and a message with no matching quote starts a new conversation. Rows with a null id
    are dropped, and duplicate ids are resolved by keeping the row with the smallest (role, text).
    """
    normalized = messages.select(
        F.col("message_id").cast("long"),
        "role",
        F.coalesce("text", F.lit("")).alias("text"),
    )
    deduplicated = deduplicate_by_min(
        normalized.filter("message_id IS NOT NULL"), ["message_id"], ["role", "text"]
    )
    with scratch(messages.sparkSession) as work:
        parsed = work.keep(_parse_messages(deduplicated, min_sentence_chars))
        parents = work.keep(
            _resolve_parents(with_range_bucket(parsed, "message_id"), work)
        )
        replies = _resolve_roots(parents, work).join(parsed, "message_id", "right")
        return create_persistent_scratch_dir(messages.sparkSession).keep(
            replies.selectExpr(
                "message_id",
                "coalesce(ancestor, message_id) AS conversation_id",
                "parent_id",
                "coalesce(depth, 0) AS depth",
                "role",
                "text",
            )
        )


def format_chats(replies: DataFrame, max_turns: int = 512) -> DataFrame:
    """Aggregate the output of ``link_replies`` into rows of ``conversation_id``, ``part``, ``messages`` and ``chat``.

    Messages are sorted by id, so each reply comes after its parent. Conversations with more than ``max_turns``
    messages are split into multiple parts. ``chat`` prefixes each text with a ``<|role|>`` line, using ``unknown``
    for a null role.
    """
    bucketed = with_range_bucket(
        replies.select("conversation_id", "message_id", "parent_id", "role", "text"),
        "message_id",
    )
    bucket_keys = ["conversation_id", "_slice"]
    bucket_offset = F.sum("count").over(
        Window.partitionBy("conversation_id").orderBy("_slice")
    ) - F.col("count")
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, bucket_offset.alias("before"))
    )
    turn_index = (
        F.col("before")
        + F.row_number().over(Window.partitionBy(*bucket_keys).orderBy("message_id"))
        - 1
    )
    parts = (
        bucketed.join(offsets, bucket_keys)
        .withColumn("part", F.floor(turn_index / max_turns))
        .groupBy("conversation_id", "part")
    )
    message_struct = F.struct("message_id", "parent_id", "role", "text")
    chats = parts.agg(F.sort_array(F.collect_list(message_struct)).alias("messages"))

    def format_message(message: Column) -> Column:
        return F.concat(
            F.lit("<|"),
            F.coalesce(message.role, F.lit("unknown")),
            F.lit("|>\n"),
            message.text,
        )

    return chats.withColumn(
        "chat", F.array_join(F.transform("messages", format_message), "\n")
    )


def _parse_messages(messages: DataFrame, min_sentence_chars: int) -> DataFrame:
    """Strip quotes and attribution lines from ``text``, and add the hashed ``passages`` of every quote level."""

    def parse_line(line: Column) -> Column:
        level = F.regexp_count(
            F.regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), F.lit(">")
        )
        return F.struct(
            level.alias("level"),
            F.regexp_replace(line, _QUOTE_PREFIX_PATTERN, "").alias("content"),
        )

    def is_content(line: Column, index: Column) -> Column:
        next_line = F.get("lines", index + 1)
        quote_line = F.when(next_line.content.rlike(r"\S"), next_line).otherwise(
            F.get("lines", index + 2)
        )
        return ~(
            F.coalesce(quote_line.level > line.level, F.lit(False))
            & line.content.rlike(_ATTRIBUTION_PATTERN)
        )

    def get_level_text(level: Column) -> Column:
        return F.array_join(
            F.filter("body", lambda line: line.level == level).content, "\n"
        )

    def parse_level(level: Column) -> Column:
        sentences = F.split(F.lower(get_level_text(level)), _SENTENCE_END_PATTERN)
        normalized = F.transform(
            sentences,
            lambda sentence: F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", ""),
        )
        return F.struct(level.alias("level"), normalized.alias("sentences"))

    with_lines = with_pushdown_barrier(
        messages, "lines", F.transform(F.split("text", r"\r?\n"), parse_line)
    )
    with_body = with_pushdown_barrier(with_lines, "body", F.filter("lines", is_content))
    with_levels = with_pushdown_barrier(
        with_body, "levels", F.transform(F.array_distinct("body.level"), parse_level)
    )
    unquoted_text = F.btrim(get_level_text(F.lit(0)), F.lit(" \t\n"))
    return with_levels.select(
        "message_id",
        "role",
        unquoted_text.alias("text"),
        _hash_passages(min_sentence_chars).alias("passages"),
    )


def _hash_passages(min_sentence_chars: int) -> Column:
    """Hash each entry of ``levels`` per sentence, as a whole, and combined with the first sentence it quotes.

    The last form distinguishes identical short replies to different messages. Passages are weighted by length.
    """

    def hash_level(entry: Column) -> Column:
        full_text = F.array_join(entry.sentences, "")
        first_quoted_sentence = F.get(
            F.flatten(
                F.filter(
                    "levels", lambda other: other.level == entry.level + 1
                ).sentences
            ),
            0,
        )
        sentences = F.filter(
            entry.sentences, lambda sentence: F.length(sentence) >= min_sentence_chars
        )
        text_with_context = F.concat_ws(
            ">", full_text, F.nullif(first_quoted_sentence, F.lit(""))
        )
        passages = F.when(
            full_text != "",
            F.array_union(sentences, F.array(full_text, text_with_context)),
        ).otherwise(F.array())
        return F.transform(
            passages,
            lambda text: F.struct(
                entry.level.alias("level"),
                F.xxhash64(text).alias("passage"),
                F.length(text).alias("weight"),
            ),
        )

    return F.flatten(F.transform("levels", hash_level))


def _resolve_parents(parsed: DataFrame, work: ScratchDir) -> DataFrame:
    """Return the ``parent_id`` of each message that quotes a passage from an earlier message."""
    passages = parsed.select("message_id", "_slice", F.inline("passages"))
    bucket_keys = ["passage", "_slice"]
    source_id = F.when(F.col("level") == 0, F.col("message_id"))
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    prior_buckets_window = preceding_frame.partitionBy("passage").orderBy("_slice")
    bucket_stats = passages.groupBy(*bucket_keys).agg(
        F.max(source_id).alias("latest"), F.max("level").alias("level")
    )
    forward_filled = bucket_stats.withColumn(
        "inherited", F.max("latest").over(prior_buckets_window)
    )
    prior_sources = work.keep(
        forward_filled.filter("inherited IS NOT NULL AND level > 0").select(
            *bucket_keys, "inherited"
        )
    )
    # Sort quoted passages first within each message so that a message cannot be the source of its own quote.
    prior_rows_window = preceding_frame.partitionBy(*bucket_keys).orderBy(
        "message_id", F.desc("level")
    )
    origin = F.coalesce(F.max(source_id).over(prior_rows_window), "inherited")
    with_origin = passages.join(prior_sources, bucket_keys, "left").withColumn(
        "origin", origin
    )
    matched_quotes = with_origin.filter("level > 0 AND origin IS NOT NULL")
    origin_weights = matched_quotes.groupBy("message_id", "level", "origin").agg(
        F.sum("weight").alias("weight")
    )
    best_match = F.max(F.struct(-F.col("level"), "weight", "origin"))
    return origin_weights.groupBy("message_id").agg(
        best_match.origin.alias("parent_id")
    )


def _resolve_roots(parents: DataFrame, work: ScratchDir) -> DataFrame:
    """Add each reply's root ``ancestor`` and ``depth`` by pointer jumping, doubling the distance in each iteration."""
    paths = parents.selectExpr(
        "*", "parent_id AS ancestor", "1L AS depth", "false AS rooted"
    )
    while (unresolved := paths.filter("NOT rooted")).count():
        ancestor_lookup = paths.selectExpr(
            "message_id AS ancestor", "struct(ancestor, depth, rooted) AS step"
        )
        extended_paths = salted_lookup(
            unresolved, ancestor_lookup, "ancestor", ["message_id"], work, "left"
        ).selectExpr(
            "message_id",
            "parent_id",
            "coalesce(step.ancestor, ancestor) AS ancestor",
            "depth + coalesce(step.depth, 0) AS depth",
            "coalesce(step.rooted, true) AS rooted",
        )
        paths = work.keep(paths.filter("rooted").unionByName(extended_paths))
    return paths

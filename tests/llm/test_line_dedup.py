"""Tests for removing duplicate runs of lines, checked against a brute-force reference."""

import random

import pytest

from farebox.llm import queries
from farebox.llm.line_dedup import (
    RunThreshold,
    keep_unrepeated_lines,
    remove_repeated_lines,
)
from tests.comparison import assert_rows_equal
from tests.llm.texts import EDGE_CASE_TEXTS, sentence, with_conflicting_columns


def brute_force_line_dedup(texts, min_lines=3, min_words=50):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        lines, removed_indices = text.split("\n"), set()
        non_blank_lines = [
            (index, line.strip(" \t\r"))
            for index, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for start in range(len(non_blank_lines)):
            for end in range(
                start + 1, min(start + 2 * min_lines, len(non_blank_lines)) + 1
            ):
                indices, run = zip(*non_blank_lines[start:end])
                if run in seen and (
                    len(run) >= min_lines or len(" ".join(run).split()) >= min_words
                ):
                    removed_indices.update(range(indices[0], indices[-1] + 1))
                seen.add(run)
        yield doc_id, "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        ), len(removed_indices)


def test_sample_matches_brute_force(spark, sample_dir, sample_column):
    assert_rows_equal(
        queries.deduplicated_lines(spark, sample_dir),
        brute_force_line_dedup(sample_column("documents", "text")),
    )


@pytest.mark.parametrize(("min_lines", "min_words"), [(3, 50), (1, 50), (5, 31)])
def test_low_cardinality_lines_match_brute_force(docs, min_lines, min_words):
    rng = random.Random(min_lines)
    lines = [
        *"abcdef",
        " a\r",
        "",
        sentence(1, 25),
        sentence(2, 25),
        sentence(3, 49),
        sentence(4, 50),
    ]
    texts = [
        "\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(120)
    ] + EDGE_CASE_TEXTS
    expected = brute_force_line_dedup(dict(enumerate(texts)), min_lines, min_words)
    assert_rows_equal(
        remove_repeated_lines(docs(*texts), RunThreshold(min_lines, min_words)),
        expected,
    )


def test_handles_skew_nulls_and_duplicate_rows(docs):
    unchanged = [(1, "a\nb\nc"), (1, "a\nb\nc"), (None, "a\nb\nc"), (3, None)]
    docs_df = docs(*unchanged, (2, "x\na\n\nb\nc"), (4, "hot\n" * 25_000))
    result_df = remove_repeated_lines(
        with_conflicting_columns(docs_df, "row", "lines", "doomed", "n_lines_removed")
    )
    expected = [(*row, 0) for row in unchanged] + [(2, "x", 4), (4, "hot\n", 24_999)]
    assert_rows_equal(
        result_df.filter("lines = 'extra'").select("doc_id", "text", "n_lines_removed"),
        expected,
    )


def test_removes_duplicate_run_at_end_of_long_document(docs):
    unique_text = "\n".join(f"line {index}" for index in range(200_000))
    result_df = remove_repeated_lines(docs("a\nb\nc", f"{unique_text}\na\nb\nc"))
    assert_rows_equal(result_df, [(0, "a\nb\nc", 0), (1, unique_text, 3)])


def test_drops_only_documents_emptied_by_deduplication(docs):
    assert_rows_equal(
        keep_unrepeated_lines(docs("a\nb\nc", "a\nb\nc\n", "", None)),
        [(0, "a\nb\nc"), (2, ""), (3, None)],
    )
    assert keep_unrepeated_lines(docs()).isEmpty()

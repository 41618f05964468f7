"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from farebox.llm import queries
from farebox.llm.minhash import MinHash
from farebox.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.comparison import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_words,
    sentence,
    with_conflicting_columns,
)


def brute_force_near_duplicates(texts):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            b" ".join(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id in combinations(shingles, 2):
        min_size, max_size = sorted((len(shingles[left_id]), len(shingles[right_id])))
        if (
            min_size
            and 4 * min_size >= 3 * max_size
            and 7 * len(shingles[left_id] & shingles[right_id])
            >= 3 * (min_size + max_size)
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(ids), doc_id == min(ids))
        for doc_id, ids in groups.items()
    ]


def test_sample_matches_brute_force(spark, sample_dir, sample_column):
    assert_rows_equal(
        queries.near_duplicate_groups(spark, sample_dir),
        brute_force_near_duplicates(sample_column("documents", "text")),
    )


def test_skewed_buckets_chains_and_edge_cases_match_brute_force(docs):
    rng = random.Random(1)
    base_words = generate_words(1, 90)
    chain_words = generate_words(2, 200)

    def make_variant(num_edits):
        positions = rng.sample(range(len(base_words)), num_edits)
        return " ".join(
            f"edit{position}" if position in positions else word
            for position, word in enumerate(base_words)
        )

    variants = [make_variant(rng.choice([1, 2, 2, 3, 3])) for _ in range(90)]
    chain = [
        " ".join(chain_words[start : start + 60])
        for start in rng.sample(range(0, 120, 6), 20)
    ]
    boundary_cases = [sentence(3, 7), sentence(3, 8), sentence(4, 78), sentence(4, 103)]
    short_texts = [
        "A b",
        "a\tB ",
        "a b c",
        "É",
        "é",
        None,
        None,
        "x " * 9,
        "x " * 5,
        "x " * 4,
    ]
    texts = [
        *variants,
        *chain,
        *boundary_cases,
        *short_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        sentence(5, 60_000),
        sentence(5, 50_000),
    ]
    assert_rows_equal(
        group_near_duplicates(docs(*texts), block_nodes=7),
        brute_force_near_duplicates(dict(enumerate(texts))),
    )


def test_drop_preserves_columns_duplicate_rows_and_null_ids(docs):
    docs_df = with_conflicting_columns(
        docs((5, "a b"), (2, "A b"), (2, "A b"), (None, "a b")),
        "kept",
        "node",
        "sketch",
    )
    assert_rows_equal(
        drop_near_duplicates(docs_df).select("doc_id", "kept"),
        [(2, "extra"), (2, "extra"), (None, "extra")],
    )


def test_empty_input_has_no_groups(docs):
    assert group_near_duplicates(docs()).isEmpty()


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_jaccard_estimate_corrects_for_random_collisions(docs, bits):
    minhash = MinHash(bits=bits)
    docs_df = docs(sentence(2, 404), sentence(1, 204), sentence(1, 404))
    pairs_df = docs_df.withColumn("base", F.lit(sentence(1, 404)))
    signatures_df = pairs_df.select(
        "doc_id",
        *[minhash.sketch(name).signature.alias(name) for name in ("text", "base")],
    )
    estimates = dict(
        signatures_df.select(
            "doc_id", minhash.estimate(F.col("text"), F.col("base"))
        ).collect()
    )
    assert estimates == pytest.approx({0: 0, 1: 0.5, 2: 1}, abs=0.17)

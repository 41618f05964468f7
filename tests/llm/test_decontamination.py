"""Tests for detecting benchmark contamination in documents."""

import random
import re

import pytest
from pyspark.sql import functions as F

from farebox.llm import decontamination, queries
from farebox.llm.decontamination import (
    DecontaminationConfig,
    drop_contaminated,
    find_leaks,
)
from farebox.operators.frames import create_local_df
from farebox.workspace import scratch
from tests.comparison import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_words,
    sentence,
    with_conflicting_columns,
)


def to_benchmark_items(df):
    return df.withColumnRenamed("doc_id", "item_id")


def test_flags_all_verbatim_leaks_in_sample_without_false_positives(
    spark, sample_dir, sample_column
):
    def get_shingles(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*[words[start:] for start in range(5)]))

    item_shingles = [
        get_shingles(text) for text in sample_column("benchmark", "text").values()
    ]
    doc_shingles = {
        doc_id: get_shingles(text)
        for doc_id, text in sample_column("documents", "text").items()
    }
    overlaps = {
        doc_id: max(len(item & shingles) / len(item) for item in item_shingles)
        for doc_id, shingles in doc_shingles.items()
    }
    flagged = dict(
        queries.benchmark_leaks(spark, sample_dir)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert len(flagged) == len(overlaps) and any(flagged.values())
    assert all(
        flagged[doc_id] == (overlap == 1)
        for doc_id, overlap in overlaps.items()
        if not 0.7 < overlap < 1
    )


def test_finds_items_of_any_length_and_offset_across_multiple_passes(docs):
    lengths = [5, 6, 7, 8, 10, 11, 23, 63, 64]
    cases = [
        (length, offset) for length in lengths for offset in (0, 1, 2, 3, 2045, 2048)
    ]
    reformatted = {
        length: sentence(length, length).upper().replace(" ", ", ")
        for length in lengths
    }
    texts = [f"{sentence(0, offset)} {reformatted[length]}" for length, offset in cases]
    items_df = to_benchmark_items(
        docs(*[(length, sentence(length, length)) for length in lengths])
    )
    expected = [
        (doc_id, length, 1.0, offset, length)
        for doc_id, (length, offset) in enumerate(cases)
    ]
    assert_rows_equal(
        find_leaks(docs(*texts), items_df, DecontaminationConfig(max_index_rows=700)),
        expected,
    )


def test_drop_contaminated_handles_edits_long_items_and_edge_cases(docs):
    words = generate_words(1, 60)
    contaminated = [
        " ".join([*words[:30], "edited", *words[31:]]),
        f"{sentence(7, 100_000)} {sentence(1, 60)} {sentence(1, 60)}",
        " ".join(generate_words(2, 200)[40:110]),
    ]
    clean = [
        None,
        *EDGE_CASE_TEXTS,
        " ".join(reversed(words)),
        sentence(1, 30),
        "too short to tell",
    ]
    items_df = to_benchmark_items(
        docs(
            None,
            "",
            "too short to tell",
            *[(7, sentence(1, 60))] * 2,
            (None, sentence(2, 200)),
        )
    )
    docs_df = with_conflicting_columns(
        docs(*clean, *contaminated, (0, None), (None, sentence(1, 60))),
        "words",
        "start",
        "item_id",
    )
    result_df = drop_contaminated(
        docs_df, with_conflicting_columns(items_df, "passage", "doc_id")
    )
    assert_rows_equal(
        result_df.select("doc_id", "words"),
        [(doc_id, "extra") for doc_id in [0, *range(len(clean))]],
    )


def test_recall_is_high_after_single_word_substitution(docs):
    items = [generate_words(seed, 40) for seed in range(200)]
    edited = [
        " ".join([*generate_words(999, seed), *words[:20], "edited", *words[21:]])
        for seed, words in enumerate(items)
    ]
    leaks = find_leaks(
        docs(*edited), to_benchmark_items(docs(*map(" ".join, items)))
    ).collect()
    assert len(leaks) >= 190 and all(leak.doc_id == leak.item_id for leak in leaks)


def test_keeps_clean_row_sharing_id_with_contaminated_row(docs):
    item = sentence(1, 20)
    clean = [(None, sentence(2, 20)), (None, None), (5, sentence(3, 20))]
    assert_rows_equal(
        drop_contaminated(
            docs(*clean, (None, item), (5, item)), to_benchmark_items(docs(item))
        ),
        clean,
    )


def test_empty_inputs_have_no_leaks(docs):
    assert find_leaks(docs(sentence(1, 9)), to_benchmark_items(docs())).isEmpty()
    assert find_leaks(docs(), to_benchmark_items(docs(sentence(1, 9)))).isEmpty()


def test_returns_one_best_match_for_duplicate_and_null_ids(docs):
    item = sentence(1, 20)
    prefixed = f"{sentence(2, 9)} {item}"
    repeated = f"{item} {item}"
    docs_df = docs(
        *[(1, prefixed), (None, prefixed), (2, repeated)] * 2,
        (2, prefixed),
        (3, None),
        (3, ""),
        (None, None),
    )
    expected = [(1, 0, 1.0, 9, 20), (None, 0, 1.0, 9, 20), (2, 0, 1.0, 0, 20)]
    assert_rows_equal(find_leaks(docs_df, to_benchmark_items(docs(item))), expected)


def test_candidates_are_verified_without_shuffle(spark, docs, capsys):
    docs_df = docs(sentence(1, 9))
    config = DecontaminationConfig()
    with scratch(spark) as workspace:
        passages = decontamination._build_passages(
            to_benchmark_items(docs_df), config, workspace
        )
        decontamination._find_passage_matches(
            docs_df, passages, decontamination._Grid.for_lengths([9]), config
        ).explain()
    assert set(re.findall(r"\w*Exchange", capsys.readouterr().out)) == {
        "BroadcastExchange"
    }


@pytest.mark.parametrize(
    "rules",
    [
        DecontaminationConfig(),
        DecontaminationConfig(radius=3),
        DecontaminationConfig(radius=8, slack=0),
    ],
)
def test_fingerprint_matches_are_deduplicated_across_blocks(spark, rules):
    rng = random.Random(4)
    masks = {
        sum(1 << bit for bit in rng.sample(range(64), num_bits))
        for num_bits in range(12)
        for _ in range(30)
    }
    fingerprints_df = create_local_df(
        spark,
        [(4, mask - 2**63) for mask in masks],
        {"size": "int", "fingerprint": "bigint"},
    )
    probes_df = decontamination._with_block_keys(fingerprints_df)
    variants_df = probes_df.filter(probes_df.fingerprint == -(2**63)).withColumn(
        "flip", F.explode(F.lit(decontamination._bit_flip_masks(rules)))
    )
    joined_df = probes_df.join(
        variants_df.selectExpr("key ^ flip AS key", "fingerprint AS wanted"), "key"
    )
    matches_df = joined_df.filter(
        f"bit_count(fingerprint ^ wanted) <= {rules.radius + rules.slack}"
    ).select("fingerprint")
    assert matches_df.count() > matches_df.distinct().count()
    assert_rows_equal(
        joined_df.filter(decontamination._is_first_matching_block(rules)).select(
            "fingerprint"
        ),
        matches_df.distinct().collect(),
    )


def test_fingerprint_is_bitwise_majority_of_word_hashes(spark):
    hashes = [random.Random(seed).getrandbits(64) - 2**63 for seed in range(14)]
    hashes_df = create_local_df(
        spark, [(hashes, 2)], {"words": "array<bigint>", "start": "int"}
    )
    windows_df = decontamination._with_fingerprints(
        hashes_df, decontamination._Grid(4, [4, 12])
    )
    for size, fingerprint in windows_df.select("size", "fingerprint").collect():
        bit_counts = [
            sum(word_hash >> bit & 1 for word_hash in hashes[2 : 2 + size])
            for bit in range(64)
        ]
        assert fingerprint % 2**64 == sum(
            1 << bit for bit in range(64) if 2 * bit_counts[bit] > size
        )


def test_block_keys_cover_all_fingerprints_within_hamming_radius(spark):
    rng = random.Random(3)
    neighbors = [sum(1 << bit for bit in rng.sample(range(64), 7)) for _ in range(300)]
    fingerprints_df = create_local_df(
        spark,
        [(4, value - 2**63) for value in [0, *neighbors]],
        {"size": "int", "fingerprint": "bigint"},
    )
    block_keys = dict(
        decontamination._with_block_keys(fingerprints_df)
        .groupBy("fingerprint")
        .agg(F.collect_set("key"))
        .collect()
    )
    index_keys = {
        key ^ mask
        for key in block_keys[-(2**63)]
        for mask in decontamination._bit_flip_masks(DecontaminationConfig(radius=7))
    }
    assert all(
        index_keys.intersection(probe_keys) for probe_keys in block_keys.values()
    )

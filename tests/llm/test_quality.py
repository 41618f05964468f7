"""Tests for the quality classifier. The low-quality texts are synthetic."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import queries
from farebox.llm.corpus import bounded_sample
from farebox.llm.quality import (
    NUM_FEATURES,
    FtrlConfig,
    NGrams,
    shard_examples,
    train_quality_model,
)
from farebox.operators.frames import create_local_df
from tests.comparison import assert_rows_equal
from tests.llm.texts import sentence, with_conflicting_columns

LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int"}


def shouted(seed, count):
    return sentence(seed, count).upper().replace(" ", "!! ")


def test_ftrl_updates_match_published_formula():
    learner = FtrlConfig(alpha=0.5, beta=1, l1=0.1, l2=0.2, batch_size=1, min_steps=3)
    z = 0
    n = 0
    weight = 0
    for _ in range(3):
        gradient = 1 / (1 + math.exp(-2 * weight)) - 1
        z += gradient - (math.sqrt(n + gradient**2) - math.sqrt(n)) / 0.5 * weight
        n += gradient**2
        weight = -(z - math.copysign(0.1, z)) / ((1 + math.sqrt(n)) / 0.5 + 0.2)
    state = learner.learn(
        np.zeros((2, NUM_FEATURES + 1)),
        NGrams(np.array([[7]]), np.array([0, 1])),
        np.array([1]),
    )
    weights = learner.weights(*state)
    assert np.flatnonzero(weights).tolist() == [7, NUM_FEATURES] and weights[
        7
    ] == pytest.approx(weight)


def test_held_out_recall_is_high_for_both_classes(spark, sample_dir, sample_column):
    labels = sample_column("labels", "quality")
    predictions = queries.quality_scores(spark, sample_dir).collect()
    assert len(predictions) == len(sample_column("documents", "lang")) and all(
        0 <= row.score <= 1 for row in predictions
    )
    for label in (0, 1):
        held_out = [
            row
            for row in predictions
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) > 0.9


def test_rejects_unseen_low_quality_text_and_scores_edge_cases(spark, docs):
    train_df = docs(
        *[(shouted, sentence)[seed % 2](seed, 30) for seed in range(20)],
        None,
        (1, sentence(1, 30)),
    )
    labels = [(doc_id, doc_id % 2) for doc_id in range(20)] + [
        (20, 1),
        (None, 0),
        (3, None),
        (5, 7),
        (99, 0),
        (1, 1),
    ]
    model = train_quality_model(
        with_conflicting_columns(train_df, "quality", "draw"),
        create_local_df(spark, labels, LABELS_SCHEMA),
    )
    long_low_quality_text = f"{sentence(52, 2000)} {shouted(53, 300_000)}"
    input_df = with_conflicting_columns(
        docs(
            None,
            "",
            shouted(50, 9),
            long_low_quality_text,
            *[(None, sentence(51, 9))] * 2,
        ),
        "score",
    )
    expected = [(0, "extra"), (1, "extra"), (None, "extra"), (None, "extra")]
    assert_rows_equal(
        model.keep_good(input_df, 0.3).select("doc_id", "score"), expected
    )
    assert (
        dict(model.score(input_df).dtypes)["score"] == "double"
        and model.score(docs()).isEmpty()
    )


def test_empty_training_set_gives_neutral_score(spark, docs):
    model = train_quality_model(docs(), create_local_df(spark, [], LABELS_SCHEMA))
    assert_rows_equal(model.score(docs("any")).select("score"), [(0.5,)])
    assert model.keep_good(docs("any"), 0.5).count() == 1


@pytest.mark.parametrize(("rows", "expected"), [(5000, 100), (100, 100), (3, 3)])
def test_bounded_sample_respects_row_limit(spark, rows, expected):
    assert bounded_sample(spark.range(rows), "id", 100).count() == expected


def test_small_sample_is_balanced_across_shards(spark):
    sharded_df = shard_examples(
        bounded_sample(spark.range(50_000).toDF("doc_id"), "doc_id", 400), 4
    )
    partition_sizes = [
        count
        for _, count in sharded_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 4 and min(partition_sizes) > 70

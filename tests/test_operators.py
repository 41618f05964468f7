"""Tests for the generic operators, checked against brute-force results."""

import json
import random
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from farebox.operators import quality
from farebox.operators.components import connected_components
from farebox.operators.dedup import deduplicate_and_flag_conflicts, deduplicate_by_max
from farebox.operators.frames import (
    conform_to_schema,
    create_local_df,
    with_canonical_names,
)
from farebox.operators.nested import (
    DOCUMENT,
    PARENT_ID,
    ROW_ID,
    infer_shape,
    normalize_documents,
)
from farebox.operators.ordering import with_preceding_max, with_global_index
from farebox.operators.salting import count_key_rows, salted_join
from farebox.operators.user_code import ReduceSpec, predict, reduce_by_key
from farebox.workspace import ScratchDir
from tests.builders import at
from tests.comparison import assert_rows_equal


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins and AQE so that joins shuffle and their partitions are not coalesced."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_conform_to_schema_adds_missing_columns_and_nulls_invalid_timestamps(spark):
    df = create_local_df(
        spark,
        [("2020-01-01 10:00:00", "5"), ("soon", None)],
        {"TIME": "string", "id": "string"},
    )
    conformed_df = conform_to_schema(
        df, {"id": "bigint", "time": "timestamp_ntz", "fee": "double"}
    )
    assert_rows_equal(
        conformed_df, [(5, at("2020-01-01 10:00"), None), (None, None, None)]
    )


def test_canonical_name_collision_keeps_first_column(spark):
    df = with_canonical_names(
        create_local_df(
            spark, [(1, 2, 3)], dict.fromkeys(["A b", "a-b", "PULocationID"], "int")
        )
    )
    assert df.first().asDict() == {"a_b": 1, "pickup_location_id": 3}


def test_deduplicate_by_max_ranks_nulls_last_and_groups_null_keys(spark):
    rows = [(None, None, "z"), (None, 1, "a"), (None, 1, "b"), (2, None, None)]
    deduped_df = deduplicate_by_max(
        create_local_df(spark, rows, {"key": "int", "rank": "int", "rest": "string"}),
        ["key"],
        ["rank"],
    )
    assert_rows_equal(deduped_df, [(None, 1, "b"), (2, None, None)])


def test_deduplicate_drops_exact_duplicates_and_flags_null_vs_value_as_conflict(spark):
    df = create_local_df(
        spark, [(1, None), (1, None), (2, None), (2, 0)], {"key": "int", "value": "int"}
    )
    assert_rows_equal(
        deduplicate_and_flag_conflicts(df, ["key"]).select("key", "conflicting"),
        [(1, False), (2, True)],
    )


def test_global_index_is_contiguous_for_sparse_sort_keys(spark):
    sort_keys = [*range(-5, 150), *range(2**62, 2**62 + 50), -(2**63)]
    rows = [(file, sort_key) for file in ("b", "a") for sort_key in sort_keys] + [
        ("c", 0)
    ]
    indexed_df = with_global_index(
        create_local_df(spark, rows, {"file": "string", "n": "bigint"}),
        "id",
        ["file"],
        "n",
    )
    assert_rows_equal(
        indexed_df, [(*row, index) for index, row in enumerate(sorted(rows))]
    )


@pytest.mark.parametrize("initial", [None, 120])
def test_preceding_max_matches_sequential_computation(spark, initial):
    rng = random.Random(1)
    rows = [(i**2, rng.choice([None, i + rng.randint(-40, 40)])) for i in range(300)]
    values = [initial, *[value for _, value in rows]]
    expected = [
        (*row, max((v for v in values[: index + 1] if v is not None), default=None))
        for index, row in enumerate(rows)
    ]
    shuffled_df = create_local_df(
        spark, rng.sample(rows, len(rows)), {"n": "bigint", "value": "bigint"}
    )
    assert_rows_equal(
        with_preceding_max(shuffled_df, "before", "value", "n", initial), expected
    )


def test_connected_components_resolves_long_chains_in_any_node_order(spark, folder):
    sorted_nodes = list(range(40))
    shuffled_nodes = random.Random(2).sample(range(100, 140), 40)
    edges = [
        *zip(sorted_nodes, sorted_nodes[1:]),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        (500, 500),
        (0, 1),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, {"a": "int", "b": "int"}),
        ScratchDir(spark, folder),
    )
    assert_rows_equal(
        components_df,
        [(node, 0) for node in range(1, 40)]
        + [(node, 100) for node in range(101, 140)],
    )


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    spark, folder, no_broadcasts
):
    skewed_df = spark.range(90_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN nullif(id % 50, 0) ELSE -1 END AS key"
    )
    key_stats_df = (
        skewed_df.groupBy("key")
        .agg(count_key_rows(), F.max("id").alias("last"))
        .where("key <> 7")
    )
    scratch_dir = ScratchDir(spark, folder)
    joined_df = salted_join(
        skewed_df, scratch_dir.keep(key_stats_df), "key", ["id"], scratch_dir, "left"
    )
    assert "Generate" not in joined_df._jdf.queryExecution().executedPlan().toString()
    expected_df = skewed_df.join(key_stats_df.select("key", "last"), "key", "left")
    assert joined_df.count() == 90_000 and joined_df.exceptAll(expected_df).isEmpty()
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id()).agg(F.count("last")).collect()
    )
    assert max(count for _, count in partition_counts) < 45_000


def test_reduce_by_key_combines_all_values_of_hot_and_null_keys(spark, tiny_batches):
    rng = random.Random(3)
    rows = [
        (rng.choice([None, 0, 0, 0, rng.randint(1, 30)]), rng.getrandbits(62))
        for _ in range(400)
    ]
    expected = defaultdict(int)
    for key, bits in rows:
        if bits % 5:
            expected[key] ^= bits
    schema = {"key": "int", "bits": "bigint"}
    spec = ReduceSpec(
        F.expr("bits % 5 > 0"),
        {"key": F.col("key")},
        {"bits": F.col("bits")},
        lambda a, b: a ^ b,
        schema,
    )
    assert_rows_equal(
        reduce_by_key(create_local_df(spark, rows, schema), spec), expected.items()
    )


def test_predict_limits_batch_size_and_converts_nan_to_null(spark, tiny_batches):
    def model(batch: pd.DataFrame):
        assert len(batch) <= 7 and list(batch) == ["x"]
        return batch["x"].to_numpy() * 2

    rows = [(index, None if index % 4 == 0 else index / 2) for index in range(40)]
    scored_df = (
        create_local_df(spark, rows, {"id": "int", "x": "double"})
        .coalesce(1)
        .select("id", predict(model, ["x"]))
    )
    assert_rows_equal(scored_df, [(index, x and 2 * x) for index, x in rows])


def test_quality_checks_report_expected_failure_counts(spark, caplog):
    rows = [
        (1, "a", 0.0),
        (1, "a", -0.001),
        (6, None, -1.0),
        (None, "b", None),
        (None, "c", 2.0),
        (2, "a", 1.0),
    ]
    failures_by_check = {
        quality.not_null("id"): 2,
        quality.unique("id"): 1,
        quality.accepted_values("id", [1, 2]): 1,
        quality.non_negative("amount", decimals=2): 1,
        quality.positive("amount"): 3,
        quality.primary_key("id", "name"): 5,
        quality.custom_sql_check("six_rows", "SELECT count(*) FROM {table}", 6): 0,
        quality.custom_sql_check(
            "no_answer", "SELECT id FROM {table} WHERE id > 9", 6
        ): 1,
    }
    df = create_local_df(
        spark, rows, {"id": "int", "name": "string", "amount": "double"}
    )
    results_df = quality.run_checks({"things": df}, {"things": list(failures_by_check)})
    assert_rows_equal(
        results_df,
        [
            ("things", c.column, c.name, 6, failures, not failures)
            for c, failures in failures_by_check.items()
        ],
    )
    assert not quality.all_passed(results_df)
    assert "positive on things.amount failed 3 times" in caplog.text


def test_empty_table_passes_row_and_key_checks(spark):
    checks = [
        quality.not_null("id"),
        quality.unique("id"),
        quality.primary_key("id", "name"),
    ]
    df = create_local_df(spark, [], {"id": "int", "name": "string"})
    results_df = quality.run_checks({"things": df}, {"things": checks})
    assert_rows_equal(
        results_df,
        [("things", check.column, check.name, 0, 0, True) for check in checks],
    )


def split(spark, *documents):
    raw_df = create_local_df(
        spark, [*enumerate(map(json.dumps, documents))], {"n": "int", "text": "string"}
    )
    parsed_df = raw_df.select("n", F.parse_json("text").alias(DOCUMENT))
    return normalize_documents(parsed_df, "docs", infer_shape(parsed_df))


def collect_non_null_data(df):
    """Return each row's non-null data columns, in document order."""
    sorted_df = df.orderBy(
        *[name for name in df.columns if name == "n" or name.endswith("_index")]
    )
    return [
        {k: v for k, v in row.asDict().items() if v is not None and k[0] != "_"}
        for row in sorted_df.collect()
    ]


def test_nested_arrays_become_child_tables_that_join_to_their_parent(spark):
    tables = split(
        spark,
        {"a": {"items": [{"id": 1, "tags": ["x", "x"]}, {"id": 2, "tags": ["y"]}]}},
        {"grid": [[1], []]},
    )
    assert set(tables) == {
        "docs",
        "docs__a__items",
        "docs__a__items__tags",
        "docs__grid",
        "docs__grid__list",
    }
    items_df = tables["docs__a__items"].selectExpr(f"{ROW_ID} AS {PARENT_ID}", "id")
    assert_rows_equal(
        tables["docs__a__items__tags"].join(items_df, PARENT_ID).select("id", "value"),
        [(1, "x"), (1, "x"), (2, "y")],
    )


def test_mixed_type_field_preserves_all_values(spark):
    tables = split(
        spark, {"f": 1}, {"f": "one"}, {"f": {"g": True}}, {"f": [2.5, {"h": 3}]}
    )
    assert collect_non_null_data(tables["docs"]) == [
        {"n": 0, "f": "1"},
        {"n": 1, "f": "one"},
        {"n": 2, "f__g": True},
        {"n": 3},
    ]
    assert collect_non_null_data(tables["docs__f"]) == [
        {"n": 3, "value": 2.5},
        {"n": 3, "h": 3},
    ]


def test_special_and_colliding_field_names_map_to_distinct_columns(spark):
    unchanged_fields = {"año": 7, "書名": 8, "version_": 9}
    special_char_fields = {"a.b `OBJECT<": 4}
    tables = split(
        spark,
        {
            "numFound": 1,
            "num_found": 2,
            "n": 3,
            "": 5,
            "../up": [6],
            "_row_id": 0,
            **unchanged_fields,
        }
        | special_char_fields,
    )
    expected = {
        "n": 0,
        "num_found": 1,
        "num_found_2": 2,
        "n_2": 3,
        "a.b `object<": 4,
        **unchanged_fields,
    }
    assert collect_non_null_data(tables["docs"]) == [expected]
    assert_rows_equal(tables["docs"].select("_", "_row_id_2"), [(5, 0)])
    assert collect_non_null_data(tables["docs__../up"]) == [{"n": 0, "value": 6}]


def test_fields_that_differ_only_in_case_are_both_kept(spark):
    assert collect_non_null_data(split(spark, {"Key": 1}, {"key": 2})["docs"]) == [
        {"n": 0, "key": 1},
        {"n": 1, "key_2": 2},
    ]

"""Tests for exact top-k inner-product search, checked against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest

from farebox.llm import queries
from farebox.llm.__main__ import main
from farebox.llm.cover_tree import CoverTree, DualTreeSearch
from farebox.llm.top_k import top_inner_products
from farebox.operators.frames import create_local_df
from farebox.sources.tables import table_path
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.texts import with_conflicting_columns

EMBEDDINGS_SCHEMA = {"vec_id": "bigint", "embedding": "array<double>"}


def test_cli_output_matches_reference_sql(spark, sample_dir, folder):
    main(
        [
            "nearest_embeddings",
            "--data-dir",
            sample_dir,
            "--output",
            f"{folder}/nearest",
        ],
        spark,
    )
    create_view_sql = (
        f"CREATE VIEW embeddings AS FROM '{table_path(sample_dir, 'embeddings')}';"
    )
    assert_matches_sql(
        spark.read.parquet(f"{folder}/nearest"),
        create_view_sql + queries.NEAREST_EMBEDDINGS_SQL,
        sample_dir,
    )


@pytest.mark.parametrize(("spread", "most_scored"), [(20, 0.35), (2000, 1.0)])
def test_dual_tree_search_is_exact_and_prunes_clustered_data(spread, most_scored):
    rng = np.random.default_rng(1)
    points = np.floor(
        rng.normal(0, 1000, (12, 4))[rng.integers(0, 12, 4000)]
        + rng.normal(0, spread, (4000, 4))
    )
    points[::9], ids = points[0], rng.permutation(4000)
    search = DualTreeSearch(
        CoverTree(points[:1000], ids[:1000]), CoverTree(points, ids), 5
    )
    actual = {
        (search.queries.ids[row], *match)
        for batch in search.matches()
        for row, *match in zip(*batch)
    }
    expected = set()
    for query_id, scores in zip(ids, points[:1000] @ points.T):
        expected |= {
            (query_id, ids[i], scores[i])
            for i in np.lexsort((ids, -scores, ids == query_id))[:5]
        }
    assert actual == expected and search.scored < most_scored * 1000 * 4000


@pytest.mark.parametrize(("k", "block_rows"), [(3, 10), (99, 1000)])
def test_ranking_handles_edge_case_vectors_ties_and_duplicates(spark, k, block_rows):
    valid_rows = [(vec_id, [vec_id % 3 - 1.0, -0.0001]) for vec_id in range(20)]
    valid_rows += [
        (20, [1.0]),
        (20, [1.0]),
        (21, []),
        (22, [123456.789, 3e5, 1.0]),
        (23, [-3e38, 3e38]),
        (24, [1e6, 7.0]),
    ]
    invalid_rows = [
        (None, [1.0, 1.0]),
        (30, None),
        (31, [1.0, None]),
        (32, [math.nan, 1.0]),
        (33, [-math.inf, 1.0]),
    ]

    def compute_score(left, right):
        dot_product = sum(
            math.floor(1024 * x) * math.floor(1024 * y) for x, y in zip(left, right)
        )
        return max(-(2**63), min(2**63 - 1, dot_product))

    expected = []
    for query_id, query_vector in dict(valid_rows).items():
        ranked = sorted(
            (-compute_score(query_vector, vector), vec_id)
            for vec_id, vector in valid_rows
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    vectors_df = with_conflicting_columns(
        create_local_df(spark, valid_rows + invalid_rows, EMBEDDINGS_SCHEMA),
        "vector",
        "tile",
        "rank",
    )
    assert_rows_equal(
        top_inner_products(vectors_df, vectors_df, k, block_rows=block_rows), expected
    )


def test_returns_empty_result_without_queries_or_candidates(spark):
    single_row_df = create_local_df(spark, [(1, [1.0])], EMBEDDINGS_SCHEMA)
    empty_df = create_local_df(spark, [], EMBEDDINGS_SCHEMA)
    assert all(
        top_inner_products(*dfs).isEmpty()
        for dfs in [
            (single_row_df, empty_df),
            (empty_df, single_row_df),
            (single_row_df, single_row_df),
        ]
    )

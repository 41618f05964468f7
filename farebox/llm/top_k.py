"""Exact top-k maximum inner product search using dual-tree traversal of cover trees.

Queries and vectors are hash-partitioned into blocks of bounded size. Each pair of a query block and a vector block is
a *tile*, for which one task builds both trees and runs the search. A tile emits at most ``k`` rows per query, and a
final ranking merges them. Duplicate vectors have different ids, so they spread across blocks like any other rows.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.cover_tree import CoverTree, DualTreeSearch
from farebox.session import get_shuffle_partitions

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
_MAX_COMPONENT = 1e100


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    scale: int = 1024,
    block_rows: int = 8192,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for up to ``k`` best matches per query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component x is quantized to
    ``floor(scale * x)``, so scores are exact integers, clamped to the 64-bit range. Ties are broken by the smaller
    id, and a query never matches its own id.

    Rows are dropped if their id or vector is null, or if a component is null, non-finite or above 1e100 in magnitude.
    Shorter vectors are zero-padded. Duplicate vector rows are each ranked, while queries are deduplicated by id,
    keeping the lexicographically smallest vector.
    """
    unique_queries = (
        _scale_vectors(queries, scale)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    vector_blocks, query_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in (vectors, queries)
    )

    def block_id(num_blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))

    def replicate(
        df: DataFrame, is_query: bool, first_tile: Column, num_tiles: int, step: int
    ) -> DataFrame:
        tile_ids = F.sequence(
            first_tile, first_tile + (num_tiles - 1) * step, F.lit(step)
        )
        return df.select(
            "*", F.lit(is_query).alias("is_query"), F.explode(tile_ids).alias("tile")
        )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k)

    tiled_df = replicate(
        unique_queries, True, block_id(query_blocks) * vector_blocks, vector_blocks, 1
    ).unionByName(
        replicate(
            _scale_vectors(vectors, scale),
            False,
            block_id(vector_blocks),
            query_blocks,
            vector_blocks,
        )
    )
    tiles = tiled_df.repartition(
        get_shuffle_partitions(vectors.sparkSession), "tile"
    ).groupBy("tile")
    matches = tiles.applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _scale_vectors(df: DataFrame, scale: int) -> DataFrame:
    """Filter to valid vectors and scale them. Flooring is left to NumPy, as the result may overflow a long."""
    components = F.col("embedding").cast("array<double>")
    is_valid = F.forall(
        components, lambda component: F.abs(component) <= _MAX_COMPONENT
    )
    vector = F.transform(components, lambda component: component * scale)
    return df.filter(F.isnotnull("vec_id") & is_valid).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    sides = tile.filter(tile["is_query"]), tile.filter(pc.invert(tile["is_query"]))
    if not all(map(len, sides)):
        return _MATCH_SCHEMA.empty_table()
    dim = pc.max(pc.list_value_length(tile["vector"])).as_py()
    query_tree, vector_tree = (
        CoverTree(_to_matrix(side["vector"], dim), side["vec_id"].to_numpy())
        for side in sides
    )
    query_indices, vec_ids, scores = map(
        np.concatenate, zip(*DualTreeSearch(query_tree, vector_tree, k).matches())
    )
    return pa.table(
        [query_tree.ids[query_indices], vec_ids, scores], schema=_MATCH_SCHEMA
    )


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return np.floor(matrix)

"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm converges in a
logarithmic number of iterations even for long chains, and never collects a node's neighbours in a single task.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.frames import cached
from farebox.operators.salting import (
    KEY_ROWS,
    count_key_rows,
    is_potential_hot_key,
    salted_lookup,
)
from farebox.workspace import ScratchDir


def connected_components(input_edges: DataFrame, work: ScratchDir) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node id in its component. Root nodes have no row of their own.

    ``input_edges`` has two columns of non-null node ids. The result is materialized in ``work``.
    """
    pairs = input_edges.toDF("a", "b").filter("a <> b")
    edges = work.keep(
        pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS parent").distinct()
    )
    while True:
        needs_iteration, is_skewed = _check_convergence_and_skew(edges)
        if not needs_iteration:
            return edges.withColumnRenamed("parent", "root")
        join_fn = (
            partial(salted_lookup, identity=edges.columns, work=work)
            if is_skewed
            else _plain_join
        )
        with cached(_large_star(edges, join_fn)) as large_star_edges:
            edges = work.keep(_small_star(large_star_edges, join_fn))


def _plain_join(edges: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    return edges.join(lookup, key, how)


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame, join_fn: Callable[..., DataFrame]) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    grandparents = _find_min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_fn(edges, grandparents, "parent", how="left")
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame, join_fn: Callable[..., DataFrame]) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    joined = join_fn(edges, _find_min_parents(edges), "node", how="inner")
    return joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _check_convergence_and_skew(edges: DataFrame) -> tuple[bool, bool]:
    """Return whether another iteration is needed and whether any node's degree is high enough to justify salting.

    The graph has converged once every node with a parent has exactly one edge.
    """
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, has_parent)"
    )
    degrees = endpoints.groupBy("id").agg(
        count_key_rows(), F.max("has_parent").alias("has_parent")
    )
    return degrees.agg(
        F.some(F.col("has_parent") & (F.col(KEY_ROWS) > 1)),
        F.some(is_potential_hot_key()),
    ).first()

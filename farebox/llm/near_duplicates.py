"""Near-duplicate document detection with b-bit MinHash and locality-sensitive hashing (LSH).

Documents that share an LSH bucket are candidates. They are prefiltered on the similarity estimated from their packed
signatures, then verified on their full shingle sets. Three steps avoid all-pairs comparisons in large groups:

1. Documents with identical shingle sets are collapsed into one *node*.
2. Each node is compared with the highest-centrality node of each of its buckets. The verified match with the highest
   centrality becomes its *hub*. Nodes that share a hub form a cluster and are connected without further comparison.
3. Only a bucket's *outliers*, the nodes outside its largest cluster, have their signatures compared with the bucket's
   other nodes. Nodes with the same center are split into *blocks* of bounded size, and an outlier's text is sent once
   to each block that contains a likely match. It is then verified against the whole block using an inverted index.

Bucket sizes are not capped, so no edge between two groups is dropped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm import batches
from farebox.llm.joins import hint_shuffle_hash, salted_join, salted_lookup
from farebox.llm.minhash import MinHash, ShingleIndex
from farebox.operators.components import connected_components
from farebox.operators.frames import union_with_label
from farebox.operators.salting import KEY_ROWS, count_key_rows
from farebox.workspace import ScratchDir, create_persistent_scratch_dir, scratch

# Starting a Python task costs about as much as reading this many texts.
_MIN_TEXTS_PER_TASK = 1000
# When sizing blocks, a text with more shingles than this counts as multiple nodes.
_SHINGLES_PER_NODE = 2000
_COMPARISON_COLUMNS = ("block", "shift", "visiting")


def group_near_duplicates(
    docs: DataFrame,
    percent: int = 75,
    minhash: MinHash = MinHash(),
    block_nodes: int = 500,
) -> DataFrame:
    """Return the integer ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Text is split on ASCII whitespace and A-Z is lowercased. Two documents are linked if the Jaccard similarity of
    their shingle sets is greater than or equal to ``percent``. ``component_id`` is the smallest id in the connected
    component, and ``kept`` is true for that document.

    Texts that are null or contain no words have no shingles and are never linked. Rows with a null id are never linked
    and are always kept. Duplicate rows get the same result, and different texts that share an id may end up in the
    same component. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = docs.select("doc_id", "text")
    with scratch(docs.sparkSession) as work:
        sketches = work.keep(
            texts.withColumn("sketch", minhash.sketch("text")).select(
                "doc_id", "sketch.*"
            )
        )
        is_linkable = F.expr("doc_id IS NOT NULL AND n_shingles > 0")
        doc_digests = sketches.filter(is_linkable).select(
            "doc_id", "n_shingles", "digest"
        )
        nodes = work.hold(
            doc_digests.groupBy("digest").agg(
                F.min("doc_id").alias("node"), count_key_rows()
            )
        )
        search = _LinkSearch(
            _find_candidates(sketches, nodes, texts, work),
            percent,
            minhash,
            block_nodes,
            work,
        )
        roots = connected_components(search.links(), work)
        digest_roots = nodes.join(roots, "node", "left").select(
            "digest", KEY_ROWS, F.coalesce("root", "node").alias("root")
        )
        members = salted_join(
            doc_digests, work.hold(digest_roots), "digest", ["doc_id"], work
        )
        unlinkable_docs = sketches.filter(~is_linkable).selectExpr(
            "doc_id", "n_shingles", "doc_id AS component_id"
        )
        groups = members.selectExpr(
            "doc_id", "n_shingles", "root AS component_id"
        ).unionByName(unlinkable_docs)
        return create_persistent_scratch_dir(docs.sparkSession).keep(
            groups.withColumn("kept", F.expr("doc_id <=> component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each ``group_near_duplicates`` group, preserving all columns."""
    duplicate_ids = (
        group_near_duplicates(docs, percent, minhash)
        .filter("NOT kept")
        .select("doc_id")
    )
    return docs.join(
        hint_shuffle_hash(duplicate_ids),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )


def _find_candidates(
    sketches: DataFrame, nodes: DataFrame, texts: DataFrame, work: ScratchDir
) -> DataFrame:
    """Materialize the nodes that share ``buckets``, with their texts. ``centrality`` is those buckets' total size."""
    node_sketches = sketches.withColumnRenamed("doc_id", "node").join(
        hint_shuffle_hash(nodes.select("node")), "node", "left_semi"
    )
    node_buckets = node_sketches.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = work.hold(
        node_buckets.groupBy("bucket").agg(count_key_rows()).filter(F.col(KEY_ROWS) > 1)
    )
    collisions = salted_join(
        node_buckets,
        shared_buckets.withColumn("size", F.col(KEY_ROWS)),
        "bucket",
        ["node"],
        work,
    )
    candidates = collisions.groupBy("node").agg(
        F.collect_set("bucket").alias("buckets"), F.sum("size").alias("centrality")
    )
    with_signatures = candidates.hint("merge").join(
        sketches.selectExpr("doc_id AS node", "n_shingles", "signature"), "node"
    )
    # Both joins leave the rows partitioned by node, so deduplicating needs no extra shuffle.
    return work.keep(
        hint_shuffle_hash(with_signatures.distinct())
        .join(texts.toDF("node", "text"), "node")
        .distinct()
    )


@dataclass(frozen=True)
class _LinkSearch:
    """Finds near-duplicate edges among the candidate nodes that share LSH buckets."""

    suspects: DataFrame
    percent: int
    minhash: MinHash
    block_nodes: int
    work: ScratchDir

    def links(self) -> DataFrame:
        """Return enough (``node``, ``partner``) edges to reproduce the similarity graph's connected components."""
        node_sketches = self.suspects.selectExpr(
            "node", "buckets", "struct(centrality, node, n_shingles, signature) AS card"
        )
        center_pairs = self._confirmed(self._central_candidates(node_sketches))
        assignments = self._placed(node_sketches, center_pairs)
        outlier_edges = self._stray_links(
            self.work.keep(self._visits(assignments)), assignments
        )
        return (
            center_pairs.filter("linked")
            .select("node", "partner")
            .unionByName(outlier_edges)
        )

    def _central_candidates(self, node_sketches: DataFrame) -> DataFrame:
        """Pair each node with the highest-centrality node of each of its buckets, if the pair passes the prefilter."""
        bucket_members = node_sketches.select(
            "node", "card", F.explode("buckets").alias("bucket")
        )
        centers = self.work.hold(
            bucket_members.groupBy("bucket").agg(
                F.max("card").alias("centre"), count_key_rows()
            )
        )
        pairs = salted_join(
            bucket_members, centers, "bucket", ["node"], self.work
        ).filter("node <> centre.node")
        filtered_pairs = pairs.filter(self._promising(F.col("centre")))
        return filtered_pairs.selectExpr(
            "node", "centre.node AS partner", "centre.centrality"
        ).distinct()

    def _confirmed(self, candidates: DataFrame) -> DataFrame:
        """Materialize the candidate pairs with ``linked``, true if their exact similarity meets the threshold."""
        pairs = self.work.hold(candidates)
        texts = self.suspects.select("node", "text")
        with_partner_text = salted_lookup(
            pairs, texts.toDF("partner", "partner_text"), "partner", ["node"], self.work
        )
        text_pairs = with_partner_text.join(texts.hint("merge"), "node").coalesce(
            self._tasks(pairs)
        )
        is_linked = self.minhash.reaches("text", "partner_text", self.percent).alias(
            "linked"
        )
        return self.work.keep(text_pairs.select(*pairs.columns, is_linked))

    def _placed(self, node_sketches: DataFrame, center_pairs: DataFrame) -> DataFrame:
        """Assign each node a ``hub`` and a ``block``. Blocks split nodes with the same top candidate (``home``)."""
        center = F.struct("centrality", "partner")
        best_centers = center_pairs.groupBy("node").agg(
            F.max(F.when(F.col("linked"), center)).partner.alias("hub"),
            F.max(center).partner.alias("home"),
        )
        default_to_self = {name: F.coalesce(name, "node") for name in ("hub", "home")}
        nodes = self.work.hold(
            node_sketches.join(best_centers, "node", "left").withColumns(
                default_to_self
            )
        )
        total_weight = F.sum(F.ceil(F.col("card.n_shingles") / _SHINGLES_PER_NODE))
        block_counts = nodes.groupBy("home").agg(
            F.ceil(total_weight / self.block_nodes).alias("blocks"), count_key_rows()
        )
        with_block_counts = salted_join(
            nodes, block_counts, "home", ["node"], self.work
        )
        return self.work.keep(
            with_block_counts.withColumn(
                "block", F.xxhash64("home", _hash_bucket("node", F.col("blocks")))
            )
        )

    def _visits(self, assignments: DataFrame) -> DataFrame:
        """Find the blocks each outlier must probe: those containing a likely match with a different hub.

        Each bucket's comparisons are split into a grid of tiles, with one join key per tile.
        """
        bucket_members = self._unsettled_seats(assignments)
        num_rows = F.ceil(F.col("strays") / self.block_nodes)
        num_columns = F.ceil(F.col("size") / self.block_nodes)
        outliers = bucket_members.filter("hub <> main").select(
            "bucket",
            _hash_bucket("node", num_rows).alias("row"),
            _explode_buckets(num_columns).alias("column"),
            "node",
            "card",
            "hub",
        )
        block_members = F.collect_list(
            F.struct("card", F.nullif("hub", "main").alias("stray_hub"))
        ).alias("members")
        blocks = bucket_members.groupBy("bucket", "block", "strays", "size").agg(
            block_members
        )
        tiles = blocks.select(
            "bucket",
            _explode_buckets(num_rows).alias("row"),
            _hash_bucket("block", num_columns).alias("column"),
            "block",
            "members",
        )

        def is_candidate(member: Column) -> Column:
            return (
                member.stray_hub.isNull() | (member.stray_hub < F.col("hub"))
            ) & self._promising(member.card)

        matches = outliers.join(
            tiles.hint("merge"), ["bucket", "row", "column"]
        ).filter(F.exists("members", is_candidate))
        return matches.select("node", "hub", "block").distinct()

    def _unsettled_seats(self, assignments: DataFrame) -> DataFrame:
        """Return the members of multi-hub buckets, with the largest hub (``main``), bucket size and outlier count."""
        bucket_members = assignments.select(
            "node", "card", "hub", "block", F.explode("buckets").alias("bucket")
        )
        hub_counts = bucket_members.groupBy("bucket", "hub").count()
        bucket_stats = hub_counts.groupBy("bucket").agg(
            F.sum("count").alias("size"), F.max(F.struct("count", "hub")).alias("top")
        )
        multi_hub_buckets = bucket_stats.filter("size > top.count").selectExpr(
            "bucket",
            "size",
            "top.hub AS main",
            "size - top.count AS strays",
            f"size AS {KEY_ROWS}",
        )
        return self.work.hold(
            salted_join(
                bucket_members,
                self.work.hold(multi_hub_buckets),
                "bucket",
                ["node"],
                self.work,
            )
        )

    def _stray_links(self, probes: DataFrame, assignments: DataFrame) -> DataFrame:
        """Co-partition each block with its probes and return the verified edges, salting hot blocks by ``shift``."""
        num_salts = F.ceil(F.count("*") / _MIN_TEXTS_PER_TASK).alias("shifts")
        probed_blocks = probes.groupBy("block").agg(num_salts, count_key_rows())
        build_side = assignments.join(probed_blocks, "block").withColumn(
            "shift", _explode_buckets(F.col("shifts"))
        )
        probe_side = salted_join(probes, probed_blocks, "block", ["node"], self.work)
        probe_side = probe_side.withColumn(
            "shift", _hash_bucket("node", F.col("shifts"))
        )
        both_sides = union_with_label("visiting", {False: build_side, True: probe_side})
        comparison_keys = hint_shuffle_hash(
            both_sides.select("node", "hub", "block", "shift", "visiting")
        )
        texts = comparison_keys.join(
            self.suspects.select("node", batches.sanitize_text("text").alias("text")),
            "node",
        )
        sorted_texts = texts.repartition(
            self._tasks(probes), "block", "shift"
        ).sortWithinPartitions(*_COMPARISON_COLUMNS)
        return sorted_texts.mapInArrow(
            partial(_link_block_candidates, self.minhash, self.percent),
            "node long, partner long",
        )

    def _promising(self, other_sketch: Column) -> Column:
        """Prefilter on set sizes and signatures: check whether the sketch in ``card`` could match ``other_sketch``."""
        sizes = F.col("card.n_shingles"), other_sketch.n_shingles
        estimate = self.minhash.estimate(
            F.col("card.signature"), other_sketch.signature
        )
        passes_size_filter = 100 * F.least(*sizes) >= self.percent * F.greatest(*sizes)
        return passes_size_filter & (
            estimate >= self.minhash.lowest_estimate(self.percent / 100)
        )

    def _tasks(self, rows: DataFrame) -> int:
        return max(
            self.work.spark.sparkContext.defaultParallelism,
            rows.count() // _MIN_TEXTS_PER_TASK,
        )


def _hash_bucket(key: str, num_buckets: Column) -> Column:
    return F.pmod(F.xxhash64(key), num_buckets)


def _explode_buckets(num_buckets: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_buckets - 1))


def _link_block_candidates(
    minhash: MinHash, percent: int, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build an inverted index over each block's nodes, then yield the edges for one probe row at a time.

    Indexed nodes that are known to be connected share a label, so a probe needs only one edge per label.
    """
    for (_, _, is_probe), nodes in groupby(
        _iter_rows_with_shingles(minhash, rows), itemgetter(0)
    ):
        if not is_probe:
            _, hubs, shingle_sets = zip(*nodes)
            index = ShingleIndex(shingle_sets)
            labels = np.array(hubs)
            continue
        for _, hub, shingles in nodes:
            if len(
                matched_labels := np.unique(labels[index.similar_to(shingles, percent)])
            ):
                labels[np.isin(labels, matched_labels)] = hub
                yield pa.record_batch(
                    {
                        "node": np.full(len(matched_labels), hub),
                        "partner": matched_labels,
                    }
                )


def _iter_rows_with_shingles(
    minhash: MinHash, rows: Iterator[pa.RecordBatch]
) -> Iterator[tuple[tuple, int, np.ndarray]]:
    for batch in rows:
        shingle_sets = (
            shingles
            for texts in batches.iter_chunks(batch["text"])
            for shingles in minhash.shingle_sets(texts)
        )
        yield from zip(
            zip(*[batch[name].to_pylist() for name in _COMPARISON_COLUMNS]),
            batch["hub"].to_pylist(),
            shingle_sets,
        )

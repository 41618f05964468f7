"""Salted joins of skewed data to a table with one row per key.

Adaptive query execution detects skew from compressed sizes, so it misses a hot key whose rows are near duplicates.
Counting rows per key identifies exactly which keys to salt. Rows with the hottest keys are salted with a hash of
their ``identity`` columns, and the matching lookup row is replicated for each salt.

The number of salted keys is capped at the number of shuffle partitions, which bounds the only forced broadcast; any
other key has fewer rows than an average partition. The replicated rows are materialized before the join, so that
Spark has accurate size statistics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.session import get_shuffle_partitions
from farebox.workspace import ScratchDir

KEY_ROWS = "key_rows"

_ROWS_PER_SALT = 10_000


def count_key_rows() -> Column:
    """Return a row count aggregate with the alias that ``salted_join`` expects."""
    return F.count("*").alias(KEY_ROWS)


def is_potential_hot_key() -> Column:
    """Return a predicate that is true for keys with enough rows to be worth salting."""
    return F.col(KEY_ROWS) > _ROWS_PER_SALT


def salted_join(
    rows: DataFrame,
    per_key: DataFrame,
    key: str,
    identity: Sequence[str],
    work: ScratchDir,
    how: str = "inner",
    hint: str | None = None,
) -> DataFrame:
    """Join ``rows`` to their materialized per-key aggregate, which holds each key's row count in ``key_rows``.

    ``per_key`` may omit keys, except those matching ``is_potential_hot_key``. The result reads from ``work``.
    ``hint`` names a join strategy; without one Spark chooses based on size.
    """
    return _join_with_salt(
        rows, per_key.drop(KEY_ROWS), per_key, key, identity, work, how, hint
    )


def salted_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    identity: Sequence[str],
    work: ScratchDir,
    how: str = "inner",
    hint: str | None = None,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a materialized lookup table that has no row counts.

    The counts are computed from ``rows``, or from ``keys`` if it is given as a cheaper source.
    """
    key_counts_df = (rows if keys is None else keys).groupBy(key).agg(count_key_rows())
    return _join_with_salt(rows, lookup, key_counts_df, key, identity, work, how, hint)


def _join_with_salt(
    rows: DataFrame,
    lookup_df: DataFrame,
    key_counts_df: DataFrame,
    key: str,
    identity: Sequence[str],
    work: ScratchDir,
    how: str,
    hint: str | None,
) -> DataFrame:
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    if not key_counts_df.filter(is_potential_hot_key()).count():
        return rows.join(lookup_df.hint(hint) if hint else lookup_df, key, how)
    num_salts = F.least(
        F.ceil(F.col(KEY_ROWS) / _ROWS_PER_SALT), F.lit(4 * num_partitions)
    ).alias("_salts")
    hot_keys_df = F.broadcast(
        work.keep(
            key_counts_df.filter(is_potential_hot_key())
            .orderBy(F.desc(KEY_ROWS))
            .limit(num_partitions)
            .select(key, num_salts)
        )
    )
    salt = F.pmod(F.xxhash64(*identity), F.coalesce("_salts", F.lit(1)))
    salted_df = (
        rows.join(hot_keys_df, key, "left").withColumn("_salt", salt).drop("_salts")
    )
    replicas_df = lookup_df.join(hot_keys_df, key).withColumn(
        "_salt", F.explode(F.sequence(F.lit(1), F.col("_salts") - 1))
    )
    salted_lookup_df = lookup_df.withColumn("_salt", F.lit(0).cast("long")).unionByName(
        work.keep(replicas_df.drop("_salts"))
    )
    return salted_df.join(
        salted_lookup_df.hint(hint) if hint else salted_lookup_df, [key, "_salt"], how
    ).drop("_salt")

"""Helpers for reading text corpus tables and sampling training data from them."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.tables import table_path

_SAMPLE_HASH_RANGE = 1 << 53


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``conversations`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def draw(key_col: str) -> Column:
    """Hash a column to a pseudo-random value in [0, 1) that is deterministic across runs and task retries."""
    return F.pmod(F.xxhash64(key_col), F.lit(_SAMPLE_HASH_RANGE)) / _SAMPLE_HASH_RANGE


def bounded_sample(df: DataFrame, key_col: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows by a hash of ``key_col``. Inputs within the limit are returned in full.

    Rows are pre-filtered to slightly more than the limit, so the sort cost does not grow with the table.
    """
    fraction = (1.1 * limit + 100) / max(df.count(), 1)
    return df.filter(draw(key_col) < fraction).orderBy(draw(key_col)).limit(limit)

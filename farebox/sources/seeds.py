"""Read seeds: small lookup tables that are maintained as files."""

from pyspark.sql import DataFrame, SparkSession

from farebox.layouts import Schema, to_ddl

_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "mode": "FAILFAST",
    # Unquoted empty fields are always null. A sentinel that never occurs keeps quoted ones as empty strings.
    "nullValue": "\0",
}


def read_seed(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a lookup table from Parquet, or by column position from UTF-8 CSV with a header and standard quoting.

    Strings are read literally, so ``NA`` is not null. A malformed line fails the load.
    """
    reader = spark.read.schema(to_ddl(schema))
    return (
        reader.parquet(path)
        if path.endswith(".parquet")
        else reader.options(**_CSV_OPTIONS).csv(path)
    )

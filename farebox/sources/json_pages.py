"""Parse each page's JSON ``response`` into a variant ``body`` without dropping valid pages.

Spark's parser rejects some valid JSON: objects with duplicate keys, and strings of over 20 million
characters. Only the pages it rejects fall back to Python's parser, which keeps the last value of a duplicate key.
Pages that fail both parsers are counted and logged.
"""

import json
import logging
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import VariantType
from pyspark.sql.variant_utils import VariantBuilder

from farebox.operators.frames import cached, with_pushdown_barrier
from farebox.sinks.files import save

log = logging.getLogger(__name__)

_MAX_VARIANT_BYTES = 128 << 20
# Group 1 captures everything from the previous match to the next number outside a string; group 2 is that number.
_JSON_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*[,\]}])"
)


def write_parsed_pages(
    pages: DataFrame, extract: Callable[[DataFrame], DataFrame], path: str
) -> DataFrame:
    """Overwrite the table at ``path`` with the output of ``extract``, a per-page transform of the parsable pages.

    Parse failures are counted during the write, so if there are none the pages are read and parsed only once.
    """
    parse_failures = Observation()
    attempted = _try_parse_pages(pages).observe(
        parse_failures, F.count_if(F.isnull("body")).alias("pages")
    )
    extracted_df = extract(_filter_parsed_pages(attempted))
    save(extracted_df, path)
    if parse_failures.get.get("pages"):
        with _retry_unparsed_pages(_try_parse_pages(pages)) as recovered_df:
            extract(recovered_df).write.parquet(path, mode="append")
    return pages.sparkSession.read.schema(extracted_df.schema).parquet(path)


@contextmanager
def parsed(pages: DataFrame) -> Iterator[DataFrame]:
    """Yield the successfully parsed pages, cached for reuse within the ``with`` block."""
    attempted = _try_parse_pages(pages).withColumn(
        "response", F.when(F.isnull("body"), F.col("response"))
    )
    with cached(attempted):
        if not attempted.where("body IS NULL").count():
            yield _filter_parsed_pages(attempted)
            return
        with _retry_unparsed_pages(attempted) as recovered_df:
            yield _filter_parsed_pages(attempted).unionByName(recovered_df)


def quote_json_numbers(pages: DataFrame) -> DataFrame:
    """Quote every number in ``response`` so that parsing preserves formatting such as ``1.50`` and ``1e3``."""
    return pages.withColumn(
        "response", F.regexp_replace("response", _JSON_NUMBER_PATTERN, '$1"$2"')
    )


def parse_strict_json(text: str | None) -> object:
    """Parse standard JSON in Python, raising ``ValueError`` for anything else."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    return json.loads(text or "", parse_constant=reject_constant)


def log_unparsable_pages(pages: DataFrame) -> None:
    """Log the number of unparsable pages and the first of them. ``pages`` holds their identifying columns."""
    count, first_page = pages.agg(F.count("*"), F.min(F.struct("*"))).first()
    if count:
        log.warning(
            "Skipped %d unreadable pages, the first being %s",
            count,
            first_page.asDict(),
        )


def _try_parse_pages(pages: DataFrame) -> DataFrame:
    return with_pushdown_barrier(pages, "body", F.try_parse_json("response"))


def _filter_parsed_pages(attempted: DataFrame) -> DataFrame:
    return attempted.where("body IS NOT NULL").drop("response")


@contextmanager
def _retry_unparsed_pages(attempted: DataFrame) -> Iterator[DataFrame]:
    unparsed_df = attempted.where("body IS NULL")
    with cached(
        unparsed_df.drop("body").mapInArrow(
            _parse_in_python, unparsed_df.drop("response").schema
        )
    ) as retried_df:
        log_unparsable_pages(retried_df.where("body IS NULL").drop("body"))
        yield retried_df.where("body IS NOT NULL")


def _parse_in_python(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, response in enumerate(batch["response"]):
            page = batch.drop_columns("response").slice(row_index, 1)
            body = pa.array(
                [_encode_variant(response.as_py(), page)], to_arrow_type(VariantType())
            )
            yield page.append_column("body", body)


class _WideVariantBuilder(VariantBuilder):
    """Supports the four-byte offsets that the variant format allows. PySpark's builder is limited to three (16 MB)."""

    def _get_integer_size(self, value: int) -> int:
        return max(1, math.ceil(value.bit_length() / 8))


def _encode_variant(
    response: str | None, page: pa.RecordBatch
) -> dict[str, bytes] | None:
    try:
        parse_strict_json(response)
    except ValueError:
        return None
    try:
        value, metadata = _WideVariantBuilder(_MAX_VARIANT_BYTES).build(response)
    except (ValueError, RecursionError) as error:
        raise ValueError(
            f"The page {page.to_pylist()[0]} is valid JSON, but cannot be stored"
        ) from error
    return {"value": value, "metadata": metadata}

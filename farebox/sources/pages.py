"""Read paginated JSON APIs, either live or from recorded responses.

Executors fetch pages from a live API in parallel. Responses are written to shared storage
before they are read, so downstream steps never call the API again.
"""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from http import HTTPStatus
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.layouts import to_ddl
from farebox.operators.frames import create_local_df, union_all
from farebox.operators.salting import KEY_ROWS, salted_join
from farebox.sources.json_pages import write_parsed_pages
from farebox.workspace import ScratchDir

PAGE_SIZE = 100

_EMPTY_ARRAY_PATTERN = r"\A\s*\[\s*\]\s*\z"


class PageSource(Protocol):
    """Provides the pages of a paginated API as DataFrames with a ``response`` column."""

    def numbered_waves(self, work: ScratchDir) -> Iterator[DataFrame]:
        """Lazily yield batches of pages in increasing ``page_no`` order."""

    def search_pages(
        self, terms: Sequence[str] | None, total_field: str, work: ScratchDir
    ) -> DataFrame:
        """Return each ``search_term``'s pages whose ``page_offset`` is below the total reported by its first page."""


def read_pages_until_empty(source: PageSource, work: ScratchDir) -> DataFrame:
    """Return the numbered pages before the first empty JSON array, or all pages if none is empty."""
    batches = []
    for batch_df in source.numbered_waves(work):
        (first_empty_page_no,) = (
            batch_df.where(F.col("response").rlike(_EMPTY_ARRAY_PATTERN))
            .agg(F.min("page_no"))
            .first()
        )
        batches.append(
            _require_successful_responses(
                batch_df
                if first_empty_page_no is None
                else batch_df.where(F.col("page_no") < first_empty_page_no)
            )
        )
        if first_empty_page_no is not None:
            break
    return union_all(batches)


def _require_successful_responses(pages_df: DataFrame) -> DataFrame:
    """Raise if any request failed. Requests past the end of a feed are filtered out before this check."""
    if "error" in pages_df.columns and (
        failed_page := pages_df.where("error IS NOT NULL").first()
    ):
        raise OSError(f"A page could not be fetched: {failed_page.asDict()}")
    return pages_df.drop("error")


def generate_page_batches(
    spark: SparkSession, connections: int = 8
) -> Iterator[DataFrame]:
    """Yield ``page_no`` batches from 1 indefinitely, doubling the batch size so that long feeds need few jobs."""
    start_page, batch_size = 1, connections
    while True:
        yield spark.range(
            start_page, start_page + batch_size, numPartitions=connections
        ).toDF("page_no")
        start_page = start_page + batch_size
        batch_size = 2 * batch_size


def _write_search_totals(
    pages_df: DataFrame, total_field: str, work: ScratchDir
) -> DataFrame:
    """Write and return the ``total`` reported by the first page of each search."""
    reported_total = F.try_variant_get("body", f"$.{total_field}", "bigint").alias(
        "total"
    )
    first_pages_df = pages_df.where("page_offset = 0").select(
        "search_term", "page_offset", "response"
    )
    return write_parsed_pages(
        first_pages_df,
        lambda df: df.select("search_term", reported_total),
        work.new_path(),
    )


@dataclass(frozen=True)
class RecordedPageSource:
    """A page source backed by recorded responses, which may include stale pages past the end of the results."""

    pages: DataFrame

    def numbered_waves(self, work: ScratchDir) -> Iterator[DataFrame]:
        """Yield all pages as a single batch."""
        yield self.pages

    def search_pages(
        self, terms: Sequence[str] | None, total_field: str, work: ScratchDir
    ) -> DataFrame:
        """Return the pages for the given search terms, or for all recorded searches if ``terms`` is None."""
        pages_df = (
            self.pages
            if terms is None
            else self.pages.where(F.col("search_term").isin(*terms))
        )
        # The total also gives each search's page count, which determines whether its key needs salting.
        totals_df = _write_search_totals(pages_df, total_field, work).withColumn(
            KEY_ROWS, F.expr(f"total DIV {PAGE_SIZE}")
        )
        joined_df = salted_join(
            pages_df, totals_df, "search_term", ["page_offset"], work
        )
        return joined_df.where("page_offset < total").drop("total")


@dataclass(frozen=True)
class LivePageSource:
    """A page source that calls a live API through ``fetch``, on executors in at most ``connections`` tasks.

    ``fetch`` is called as ``fetch(page_no=...)`` or ``fetch(search_term=..., page_offset=..., page_size=...)``
    and returns the response body as text.
    """

    spark: SparkSession
    fetch: Callable[..., str]
    connections: int = 8

    def numbered_waves(self, work: ScratchDir) -> Iterator[DataFrame]:
        """Fetch pages in batches, starting at page 1."""
        return (
            self._request(batch_df, work)
            for batch_df in generate_page_batches(self.spark, self.connections)
        )

    def search_pages(
        self, terms: Sequence[str] | None, total_field: str, work: ScratchDir
    ) -> DataFrame:
        """Fetch the first page of every search, then all remaining pages in a single batch."""
        if terms is None:
            raise ValueError("A live search needs search terms")
        request_schema = {
            "search_term": "string",
            "page_offset": "bigint",
            "page_size": "int",
        }
        first_requests_df = create_local_df(
            self.spark, [(term, 0, PAGE_SIZE) for term in set(terms)], request_schema
        )
        first_pages_df = _require_successful_responses(
            self._request(first_requests_df, work)
        )
        multi_page_searches_df = _write_search_totals(
            first_pages_df, total_field, work
        ).where(f"total > {PAGE_SIZE}")
        remaining_requests_df = multi_page_searches_df.selectExpr(
            "search_term",
            f"explode(sequence({PAGE_SIZE}L, total - 1, {PAGE_SIZE})) AS page_offset",
            f"{PAGE_SIZE} AS page_size",
        )
        pages_df = first_pages_df.union(
            _require_successful_responses(self._request(remaining_requests_df, work))
        ).drop("page_size")
        return RecordedPageSource(pages_df).search_pages(None, total_field, work)

    def _request(self, requests_df: DataFrame, work: ScratchDir) -> DataFrame:
        fetch = self.fetch

        def fetch_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for request in batch.to_dict("records"):
                    try:
                        result = {"response": fetch(**request), "error": None}
                    except OSError as error:
                        result = {"response": None, "error": repr(error)}
                    yield pd.DataFrame([request | result])

        schema = to_ddl(
            {**dict(requests_df.dtypes), "response": "string", "error": "string"}
        )
        return work.keep(
            requests_df.repartition(self.connections).mapInPandas(fetch_pages, schema)
        )


@dataclass(frozen=True)
class UrlTemplateFetcher:
    """A ``fetch`` callable for ``LivePageSource`` using a URL template like ``https://host/rides?page={page_no}``."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 120
    retry_after_seconds: Sequence[float] = (1, 4, 16)

    def __call__(self, **params: object) -> str:
        """Fetch one page, retrying with backoff on connection failures, server errors and rate limiting."""
        url = self.url.format(
            **{name: quote(str(value), safe="") for name, value in params.items()}
        )
        for delay in self.retry_after_seconds:
            try:
                return self._get(url)
            except OSError as error:
                if not _is_retryable(error):
                    raise
                time.sleep(delay)
        return self._get(url)

    def _get(self, url: str) -> str:
        with urlopen(
            Request(url, headers=dict(self.headers)), timeout=self.timeout_seconds
        ) as response:
            return response.read().decode()


def _is_retryable(error: OSError) -> bool:
    if not isinstance(error, HTTPError):
        return True
    return (
        error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
        or error.code == HTTPStatus.TOO_MANY_REQUESTS
    )

"""Client for the paginated trip API. Requests run on the executors, a few pages per task."""

import json
import random
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from curbline.functions.times import TimestampLike
from curbline.schema import API_LOG_SCHEMA, START_TIME, TRIP_COLUMNS
from curbline.sources.api_log import HTTP_OK, get_page_status, extract_page_trips
from curbline.storage.workspace import staged

Transport = Callable[[str, Mapping[str, str], float], tuple[int, str]]

PAGE_SIZE = 1000
MAX_CONNECTIONS = 16

# Transient client errors: Request Timeout and Too Many Requests.
_RETRYABLE_CLIENT_ERRORS = (408, 429)


class DownloadError(RuntimeError):
    """Raised when some pages could not be fetched, leaving the trip data incomplete."""


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> tuple[int, str]:
    """Send a GET request and return the status and body, including for HTTP error responses."""
    request = urllib.request.Request(url, headers=dict(headers))
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class TripApi:
    """Client for a trip endpoint paginated by ``$limit`` and ``$offset``.

    ``between`` sets an inclusive server-side filter on the start time. ``order`` sets a stable
    sort order so that pages do not overlap. ``transport`` overrides the HTTP client; it takes the
    URL, headers and timeout, and returns the status and body.
    """

    url: str
    between: tuple[TimestampLike | None, TimestampLike | None] | None = None
    order: str = f"{START_TIME},trip_id"
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60.0
    max_attempts: int = 4
    backoff_seconds: float = 1.0
    transport: Transport = http_get

    def __post_init__(self) -> None:
        if self.max_attempts < 1:
            raise ValueError("max_attempts must be at least 1")

    def window(self) -> list[datetime | None]:
        """Return the lower and upper bounds of the start time filter; None means unbounded."""
        return [
            bound and datetime.fromisoformat(str(bound))
            for bound in self.between or (None, None)
        ]

    def page_url(self, offset: int, limit: int) -> str:
        """Build the request URL for one page."""
        params = {"$limit": limit, "$offset": offset, "$order": self.order}
        lower, upper = (bound and f"'{bound.isoformat()}'" for bound in self.window())
        if lower and upper:
            params["$where"] = f"{START_TIME} between {lower} and {upper}"
        elif lower or upper:
            params["$where"] = (
                f"{START_TIME} >= {lower}" if lower else f"{START_TIME} <= {upper}"
            )
        separator = "&" if "?" in self.url else "?"
        return self.url + separator + urllib.parse.urlencode(params, safe="$")

    def attempts(
        self, offset: int, limit: int
    ) -> Iterator[tuple[int | None, str | None]]:
        """Request a page and yield the status and body of each attempt.

        Retries with exponential backoff and jitter until the request succeeds, fails with a
        non-retryable error, or reaches ``max_attempts``.
        """
        url = self.page_url(offset, limit)
        for attempt in range(self.max_attempts):
            if attempt:
                time.sleep(
                    self.backoff_seconds * 2 ** (attempt - 1) * random.uniform(1, 2)
                )
            try:
                status, body = self.transport(url, self.headers, self.timeout_seconds)
            except (OSError, HTTPException):
                status, body = None, None
            yield status, body
            if not _is_retryable(status, body):
                return


def build_page_requests(
    spark: SparkSession,
    pull_id: int,
    offset: int,
    limit: int,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Build one request row per page, covering ``limit`` records starting at ``offset``."""
    end_offset = offset + limit
    return spark.range(offset, end_offset, page_size).select(
        F.lit(pull_id).cast("long").alias("pull_id"),
        F.col("id").alias("page_offset"),
        F.least(end_offset - F.col("id"), F.lit(page_size))
        .cast("int")
        .alias("page_limit"),
    )


def fetch_pages(
    requests_df: DataFrame,
    get_api_for_pull: Callable[[int], TripApi],
    first_response_id: int = 0,
    max_connections: int = MAX_CONNECTIONS,
) -> DataFrame:
    """Fetch pages using at most ``max_connections`` tasks and return one log row per attempt.

    Every evaluation resends the requests, so materialize the result before using it. If present,
    the ``endpoint``, ``start_from`` and ``start_to`` columns override the API's URL and filter.
    """
    log_schema = to_arrow_schema(API_LOG_SCHEMA)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (page for batch in batches for page in batch.to_pylist())
        request_count = 0
        for page in pages:
            api = get_api_for_pull(page["pull_id"])
            if "endpoint" in page:
                time_range = page["start_from"], page["start_to"]
                api = replace(api, url=page["endpoint"], between=time_range)
            for status, body in api.attempts(page["page_offset"], page["page_limit"]):
                # Interleave response IDs across partitions to keep them unique.
                response = {
                    "response_id": first_response_id
                    + request_count * max_connections
                    + page["connection"],
                    "fetched_at": datetime.now(),
                    "http_status": status,
                    "body": body,
                }
                request_count += 1
                yield pa.RecordBatch.from_pylist([page | response], log_schema)

    partitioned_df = requests_df.repartition(max_connections, "pull_id", "page_offset")
    return partitioned_df.withColumn("connection", F.spark_partition_id()).mapInArrow(
        fetch_partition, API_LOG_SCHEMA
    )


def read_trips_api(
    spark: SparkSession,
    api: TripApi | str,
    limit: int,
    offset: int = 0,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Read up to ``limit`` trips starting at ``offset`` from a :class:`TripApi` or URL.

    Timestamps remain strings. Raises :class:`DownloadError` rather than returning partial results.
    For resumable downloads, see :func:`curbline.jobs.download.download_pull`.
    """
    api = TripApi(api) if isinstance(api, str) else api
    requests_df = build_page_requests(spark, 0, offset, limit, page_size)
    api_log_df = staged(fetch_pages(requests_df, lambda _: api))
    failed_count = get_page_status(api_log_df).where(F.isnull("records")).count()
    if failed_count:
        raise DownloadError(
            f"{failed_count} pages failed after up to {api.max_attempts} attempts each"
        )
    return extract_page_trips(api_log_df).select(*TRIP_COLUMNS)


def _is_retryable(status: int | None, body: str | None) -> bool:
    if status != HTTP_OK:
        return (
            status is None or status // 100 != 4 or status in _RETRYABLE_CLIENT_ERRORS
        )
    try:
        return not isinstance(json.loads(body or ""), list)
    except ValueError:
        return True

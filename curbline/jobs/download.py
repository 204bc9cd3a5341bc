"""Resumable downloads from the live API into a response log.

Pages are fetched in batches. Each batch is written to its own ``wave-*`` folder and is read only
once committed, so an interruption leaves no undetected gap. The end of a pull is unknown until a
partial page arrives, so the prefetch window grows with each batch. A log has one writer at a time.

The log also stores each pull's request parameters. Offsets are only valid within one filtered
result set, so a pull always resumes with its original endpoint, filter and limit.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbline.operators.joins import skew_aware_join
from curbline.operators.rows import first_per_key, create_empty_df, union_all
from curbline.schema import API_LOG_SCHEMA, API_PULL_SCHEMA
from curbline.sources.api_client import (
    MAX_CONNECTIONS,
    PAGE_SIZE,
    DownloadError,
    TripApi,
    fetch_pages,
)
from curbline.sources.api_log import (
    PAGE_KEY,
    is_full_page,
    get_page_status,
    extract_page_trips,
    find_unfinished_pulls,
)
from curbline.storage.files import (
    SUCCESS_MARKER,
    join_path,
    contains,
    find_paths,
    read_table,
    write_table,
)
from curbline.storage.workspace import checkpoint

MAX_PAGES_AHEAD = 4096

_PULLS_DIR = "pulls"


def download_pull(
    spark: SparkSession,
    api: TripApi,
    log_folder: str,
    pull_id: int,
    offset: int = 0,
    limit: int | None = None,
    page_size: int = PAGE_SIZE,
    connections: int = MAX_CONNECTIONS,
) -> DataFrame:
    """Start or resume a pull of up to ``limit`` records (all if None), beginning at ``offset``.

    Returns the status of the pages that still have no valid response.
    """
    pull_row = (pull_id, api.url, *api.window(), offset, limit, page_size)
    pulls = spark.createDataFrame([pull_row], API_PULL_SCHEMA)
    add_pulls(pulls, log_folder)
    return _download_missing_pages(pulls, lambda _: api, log_folder, connections)


def add_pulls(pulls: DataFrame, log_folder: str) -> None:
    """Register new pulls in the log, rejecting ids already registered with other parameters."""
    existing_pulls = read_pulls(pulls.sparkSession, log_folder)
    new_pulls = checkpoint(pulls.select(API_PULL_SCHEMA.names).subtract(existing_pulls))
    if conflict := existing_pulls.join(new_pulls, "pull_id", "left_semi").first():
        raise DownloadError(
            f"this pull began as {conflict.asDict()}; use a new id for other terms"
        )
    if not new_pulls.isEmpty():
        new_pulls.write.parquet(join_path(log_folder, _PULLS_DIR), mode="append")


def resume_downloads(
    spark: SparkSession,
    api_factory: Callable[[int], TripApi],
    log_folder: str,
    connections: int = MAX_CONNECTIONS,
) -> DataFrame:
    """Fetch the missing pages of each pull in the log, up to its last page or its limit.

    ``api_factory`` returns the API client for a pull id; the URL and parameters come from the log.
    Returns the status of the pages that still have no valid response.
    """
    return _download_missing_pages(
        read_pulls(spark, log_folder), api_factory, log_folder, connections
    )


def downloaded_trips(spark: SparkSession, log_folder: str) -> DataFrame:
    """Return the typed trips in the log that fall within their pull's offset and limit."""
    trips = extract_page_trips(read_log(spark, log_folder))
    joined = skew_aware_join(trips, read_pulls(spark, log_folder), ["pull_id"])
    return joined.filter(F.col("record_index") < _remaining_record_count()).select(
        trips.columns
    )


def read_pulls(spark: SparkSession, log_folder: str) -> DataFrame:
    """Read the request parameters of each pull in the log."""
    if not contains(spark, log_folder, _PULLS_DIR):
        return create_empty_df(spark, API_PULL_SCHEMA)
    return read_table(spark, join_path(log_folder, _PULLS_DIR), API_PULL_SCHEMA)


def read_log(spark: SparkSession, log_folder: str) -> DataFrame:
    """Read the committed batches and any top-level Parquet files in the log folder."""
    markers = find_paths(spark, log_folder, f"wave-*/{SUCCESS_MARKER}")
    paths = [marker.removesuffix(SUCCESS_MARKER) for marker in markers]
    paths += find_paths(spark, log_folder, "*.parquet")
    if not paths:
        return create_empty_df(spark, API_LOG_SCHEMA)
    return spark.read.schema(API_LOG_SCHEMA).parquet(*paths)


def _download_missing_pages(
    pulls: DataFrame,
    api_factory: Callable[[int], TripApi],
    log_folder: str,
    connections: int,
) -> DataFrame:
    spark = pulls.sparkSession
    latest_log = read_log(spark, log_folder)
    pages = _get_page_statuses(latest_log, pulls)
    pages_ahead = 1
    requests = _build_page_requests(_find_missing_pages(pages, pulls), pulls)

    while not requests.isEmpty():
        first_id = latest_log.agg(F.zeroifnull(F.max("response_id") + 1)).first()[0]
        responses = fetch_pages(requests, api_factory, first_id, connections)
        latest_log = write_table(responses, join_path(log_folder, f"wave-{first_id}"))

        # Planning the next batch only needs each pull's last page, with its highest record count.
        known_pages = pages.unionByName(get_page_status(latest_log))
        sort_order = F.desc("page_offset"), F.desc_nulls_last("records")
        pages = checkpoint(first_per_key(known_pages, ["pull_id"], *sort_order))
        pages_ahead = min(max(connections, 2 * pages_ahead), MAX_PAGES_AHEAD)
        requests = _build_page_requests(_get_next_pages(pages, pages_ahead), pulls)

    missing_pages = _find_missing_pages(
        _get_page_statuses(read_log(spark, log_folder), pulls), pulls
    )
    return _build_page_requests(missing_pages, pulls).select(*PAGE_KEY, "last_status")


def _remaining_record_count() -> Column:
    """Return a pull's remaining record count at ``page_offset``, or 0 before its first offset."""
    consumed = F.col("page_offset") - F.col("first_offset")
    return F.when(
        consumed >= 0, F.coalesce("row_limit", F.lit(2**63 - 1)) - consumed
    ).otherwise(0)


def _get_page_statuses(log: DataFrame, pulls: DataFrame) -> DataFrame:
    """Return the status of the logged pages within the offset ranges of ``pulls``."""
    ranges = pulls.select("pull_id", "first_offset", "row_limit")
    return checkpoint(
        get_page_status(
            skew_aware_join(log, ranges, ["pull_id"]).filter(
                _remaining_record_count() > 0
            )
        )
    )


def _find_missing_pages(pages: DataFrame, pulls: DataFrame) -> DataFrame:
    """Find pages with no valid response that start a pull, follow a full page or already failed.

    A partial page marks the end of a pull, so pages after it are not considered missing.
    """
    candidates = [
        pages,
        pulls.select("pull_id", F.col("first_offset").alias("page_offset")),
        pages.filter(is_full_page()).select("pull_id", _offset_after(F.lit(1))),
    ]
    running_window = Window.partitionBy("pull_id").orderBy("page_offset")
    return (
        union_all(candidates, allow_missing=True)
        .groupBy(*PAGE_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("records", "page_limit", "last_status")
            )
        )
        .withColumn(
            "ends",
            F.count_if(F.col("records") < F.col("page_limit")).over(running_window),
        )
        .filter(F.isnull("records") & (F.col("ends") == 0))
        .select(*PAGE_KEY, "last_status")
    )


def _get_next_pages(pages: DataFrame, pages_ahead: int) -> DataFrame:
    """Return the next ``pages_ahead`` pages of each pull whose last page is full."""
    steps = F.explode(F.sequence(F.lit(1), F.lit(pages_ahead)))
    unfinished = find_unfinished_pulls(pages).withColumn("steps", steps)
    return unfinished.select("pull_id", _offset_after(F.col("steps")))


def _offset_after(n_pages: Column) -> Column:
    return (F.col("page_offset") + n_pages * F.col("page_limit").cast("long")).alias(
        "page_offset"
    )


def _build_page_requests(pages: DataFrame, pulls: DataFrame) -> DataFrame:
    """Join in-range pages to their pull's parameters, capping page size at the remaining limit."""
    requests = pages.join(pulls, "pull_id").filter(_remaining_record_count() > 0)
    page_limit = F.least("page_limit", _remaining_record_count()).cast("int")
    return checkpoint(requests.withColumn("page_limit", page_limit))

"""End-to-end jobs that load API records into the warehouse and publish its analyses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions.times import (
    epoch_microseconds,
    parse_export_time,
    parse_iso_time,
)
from curbline.jobs.publish import STANDARD_ANALYSES, publish, publish_analyses
from curbline.operators import fleet
from curbline.operators.cleaning import parse_timestamps
from curbline.operators.rows import create_empty_df
from curbline.operators.star import StarSchema
from curbline.schema import TRIP_COLUMNS
from curbline.sources import api_log
from curbline.sources.json_records import (
    parse_record_lines,
    record_rejection_reason,
    cast_records,
)
from curbline.storage.files import join_path, write_table
from curbline.storage.workspace import checkpoint, scratch
from curbline.warehouse import incremental
from curbline.warehouse.audit import verify_warehouse
from curbline.warehouse.catalog import register_warehouse
from curbline.warehouse.incremental import RecordSource, version
from curbline.warehouse.store import get_initial_load_id, open_warehouse

HISTORICAL_FLEET_RECOMMENDATION = "fleet_recommendation_of_history"


def api_to_warehouse(
    download_log: DataFrame,
    saved_lines: DataFrame,
    warehouse_dir: str,
    database: str | None = None,
) -> StarSchema:
    """Upsert downloaded and saved records into a warehouse and return its registered tables.

    ``saved_lines`` holds the ``file_name``, ``line_id`` and ``line`` of record files. Each trip is
    deduplicated to its most recently fetched record, falling back to the saved line with the
    highest id, so loads are idempotent and order-independent. A new directory is initialized with
    an empty warehouse.

    Reports for this load are written to the ``ingest`` subdirectory: ``missing_pages`` lists the
    pages to refetch, and ``quarantine`` holds the source location of each rejected record.
    """
    spark = download_log.sparkSession
    reports_dir = join_path(warehouse_dir, "ingest")
    with scratch(spark) as stage:
        download_log = stage(api_log.parse_bodies(download_log))
        missing_pages = api_log.find_pages_to_refetch(
            checkpoint(api_log.get_page_status(download_log))
        )
        write_table(missing_pages, join_path(reports_dir, "missing_pages"))

        records = stage(_parse_versioned_records(download_log, saved_lines))
        rejected_records = records.filter(F.isnotnull("fault")).drop("version")
        write_table(rejected_records, join_path(reports_dir, "quarantine"))

        trips = records.filter(F.isnull("fault")).select(*TRIP_COLUMNS, "version")
        trips = parse_timestamps(trips, parse_iso_time)
        n_buckets = incremental.get_bucket_count(trips)
        incremental.load_history(
            create_empty_df(spark, trips.schema), warehouse_dir, n_buckets
        )
        incremental.upsert_records(trips, warehouse_dir)
    return register_warehouse(spark, warehouse_dir, database)


def feed_to_published_analyses(
    feed: DataFrame,
    warehouse_dir: str,
    output_dir: str,
    history: DataFrame | None = None,
    database: str | None = None,
) -> DataFrame:
    """Apply raw feed records, publish all analyses, and return the fleet recommendation changes.

    The first run requires the raw ``history``. The baseline is always the recommendation from the
    history alone, so splitting a feed across loads or replaying it gives the same comparison. The
    audit of the registered tables is also published, as ``key_audit``; a failure aborts the run.
    """
    spark = feed.sparkSession
    if history is not None:
        incremental.load_history(
            parse_timestamps(history, parse_export_time), warehouse_dir
        )
    baseline = publish(
        spark,
        lambda: fleet.fleet_recommendation(
            open_warehouse(spark, warehouse_dir, loads=0).trips
        ),
        join_path(output_dir, HISTORICAL_FLEET_RECOMMENDATION),
        get_initial_load_id(spark, warehouse_dir),
    )
    incremental.apply_feed(parse_timestamps(feed, parse_iso_time), warehouse_dir)
    analyses = {
        "key_audit": lambda ctx: verify_warehouse(ctx.star),
        **STANDARD_ANALYSES,
    }
    results = publish_analyses(
        spark, warehouse_dir, output_dir, analyses=analyses, database=database
    )
    return fleet.advice_changes(baseline, results["fleet_recommendation"])


def _parse_versioned_records(
    download_log: DataFrame, saved_lines: DataFrame
) -> DataFrame:
    """Parse API pages and saved lines into typed records with ``fault`` and ``version`` columns."""
    api_version = version(
        RecordSource.DOWNLOAD,
        time=epoch_microseconds(F.col("fetched_at")),
        sequence=F.col("response_id"),
        place=F.col("record_index"),
    )
    elements = api_log.page_elements(download_log, "response_id", "fetched_at")
    api_records = cast_records(
        elements.select("*", api_version, record_rejection_reason().alias("fault"))
    )
    file_version = version(RecordSource.SAVED_FILE, sequence=F.col("line_id"))
    file_records = parse_record_lines(
        saved_lines.select("file_name", "line_id", "line", file_version)
    )
    return api_records.unionByName(file_records, allowMissingColumns=True)

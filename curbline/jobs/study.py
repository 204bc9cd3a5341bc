"""End-to-end jobs that load CSV exports into a warehouse and produce a fleet recommendation."""

import logging

from pyspark.sql import DataFrame, SparkSession

from curbline.functions.times import parse_export_time
from curbline.jobs.ingest import ingest_csv
from curbline.jobs.publish import STANDARD_ANALYSES, publish_analyses
from curbline.operators.anomalies import anomaly_summary
from curbline.operators.cleaning import clean_trips
from curbline.operators.star import StarSchema
from curbline.storage.files import join_path
from curbline.warehouse.audit import verify_warehouse
from curbline.warehouse.catalog import register_warehouse
from curbline.warehouse.store import write_warehouse

# Skip trip_details: it is as large as the fact table, and the study never reads it.
STUDY_ANALYSES = {
    **{
        name: analysis
        for name, analysis in STANDARD_ANALYSES.items()
        if name != "trip_details"
    },
    "anomaly_summary": lambda ctx: anomaly_summary(ctx.trips),
}

_ONE_ROW_REPORTS = (
    "trip_count",
    "trip_summary_stats",
    "null_profile",
    "anomaly_summary",
)

_log = logging.getLogger(__name__)


def csv_to_warehouse(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    by_month: bool = False,
    database: str | None = None,
) -> StarSchema:
    """Load CSV exports into a warehouse, then register, verify and return its tables.

    The CSV is parsed once and staged as Parquet in the warehouse's ``ingest`` subdirectory, along
    with the quarantined files and lines. The three tables are built from the staged copy.
    """
    ingested = ingest_csv(spark, input_dir, join_path(warehouse_dir, "ingest"))
    write_warehouse(
        clean_trips(ingested.trips, parse_export_time), warehouse_dir, by_month
    )
    star = register_warehouse(spark, warehouse_dir, database)
    verify_warehouse(star)
    return star


def csv_to_fleet_advice(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    output_dir: str,
    database: str | None = None,
) -> DataFrame:
    """Load CSV exports and return the fleet recommendation.

    Also publishes the profile, demand and congestion analyses.
    """
    csv_to_warehouse(spark, input_dir, warehouse_dir, database=database)
    results = publish_analyses(
        spark, warehouse_dir, output_dir, analyses=STUDY_ANALYSES, database=database
    )
    if _log.isEnabledFor(logging.INFO):
        for name in _ONE_ROW_REPORTS:
            _log.info("%s: %s", name, results[name].first().asDict())
    return results["fleet_recommendation"]

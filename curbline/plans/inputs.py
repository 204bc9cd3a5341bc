"""Shared dataset inputs for the named queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from curbline.functions.times import parse_export_time
from curbline.operators.cleaning import (
    fill_outside_areas,
    is_complete,
    parse_timestamps,
)
from curbline.operators.rows import block_filter_pushdown
from curbline.schema import PAYMENT_COLUMNS
from curbline.sources import dataset
from curbline.sources.text_files import restore_csv_files, restore_files
from curbline.storage.workspace import new_work_folder


def history(
    spark: SparkSession, data_dir: str, filtered_on: Sequence[str] = ()
) -> DataFrame:
    """Return every row of the historical export, with parsed timestamps.

    A timestamp column is only parsed if the query uses it. List those the query also filters on in
    ``filtered_on`` to block filter pushdown, so they are parsed once instead of once per reference.
    """
    parsed = parse_timestamps(
        dataset.read(spark, data_dir, dataset.HISTORY), parse_export_time
    )
    return block_filter_pushdown(parsed, *filtered_on)


def trips(
    spark: SparkSession, data_dir: str, filtered_on: Sequence[str] = ()
) -> DataFrame:
    """Return denormalized trip fact rows, with company and payment values in place of IDs.

    This gives a standalone query the same result as the warehouse in one pruned scan, without
    building or joining any dimension tables.
    """
    return fill_outside_areas(
        history(spark, data_dir, filtered_on).filter(is_complete())
    )


def get_payment_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct payment tuples: the transaction table rows without their IDs."""
    return (
        dataset.read(spark, data_dir, dataset.HISTORY)
        .select(*PAYMENT_COLUMNS)
        .distinct()
    )


def restore_csv_exports(spark: SparkSession, data_dir: str) -> str:
    """Restore the CSV exports from archived lines into a new directory and return its path."""
    output_dir = new_work_folder(spark, "exports")
    restore_csv_files(dataset.read(spark, data_dir, dataset.CSV_LINES), output_dir)
    return output_dir


def restore_json_records(spark: SparkSession, data_dir: str) -> str:
    """Restore the JSON files from archived lines into a new directory and return its path."""
    output_dir = new_work_folder(spark, "records")
    restore_files(dataset.read(spark, data_dir, dataset.JSON_LINES), output_dir)
    return output_dir

"""Run a job or a named query: ``python -m curbline <command>``.

Each command is a function in this module. Its parameters after the session become positional
arguments, and its keyword-only parameters become options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from curbline import jobs
from curbline.operators.cleaning import parse_timestamps
from curbline.operators.rows import create_empty_df
from curbline.plans import discover_queries
from curbline.schema import FEED_SCHEMA, JSON_LINE_SCHEMA, TRIP_SCHEMA
from curbline.session import build_session
from curbline.sources import csv_checks
from curbline.sources.api_client import (
    MAX_CONNECTIONS,
    PAGE_SIZE,
    DownloadError,
    TripApi,
)
from curbline.sources.text_files import read_numbered_lines
from curbline.storage.files import join_path, read_table, write_table
from curbline.streaming import demand, ingest, revisions, trips
from curbline.streaming.sources import stream_feed, stream_lines
from curbline.warehouse import monthly
from curbline.warehouse.store import WarehouseError

STREAMS = {
    "json-ingest": (stream_lines, ingest.start_json_ingest),
    "latest-trips": (stream_feed, trips.start_latest_trips),
    "anomaly-alerts": (stream_feed, trips.start_anomaly_alerts),
    "taxi-positions": (stream_feed, trips.start_taxi_positions),
    "area-demand": (stream_feed, demand.start_area_demand),
    "demand-vs-history": (stream_feed, demand.start_demand_vs_history),
    "fleet-recommendation": (stream_feed, revisions.start_fleet_recommendation),
    "route-congestion": (stream_feed, revisions.start_route_congestion),
}

MODELS = {"demand": jobs.backtest_demand, "durations": jobs.backtest_durations}


def query(
    spark: SparkSession, query_name: str, data_dir: str, *, output: str | None = None
):
    """Run a named query on a dataset folder; show its first rows, or write all under --output."""
    result = discover_queries()[query_name](spark, data_dir)
    if output:
        write_table(result, join_path(output, query_name))
    else:
        result.show(truncate=False)


def ingest_csv(spark: SparkSession, input_folder: str, output_folder: str):
    """Load CSV exports into typed Parquet, quarantining malformed lines."""
    jobs.ingest_csv(spark, input_folder, output_folder)


def ingest_json(spark: SparkSession, input_folder: str, output_folder: str):
    """Load saved API records into typed Parquet, quarantining malformed lines."""
    jobs.ingest_json(spark, input_folder, output_folder)


def ingest_api_log(spark: SparkSession, log_folder: str, output_folder: str):
    """Load the trips of a download log into typed Parquet, and list the missing pages."""
    jobs.ingest_api_log(jobs.read_log(spark, log_folder), output_folder)


def check_csv(spark: SparkSession, input_folder: str, output_folder: str):
    """Report the headers, inferred column types and malformed lines of CSV exports."""
    lines = read_numbered_lines(spark, input_folder)
    write_table(
        csv_checks.build_header_mapping(lines), join_path(output_folder, "headers")
    )
    write_table(
        csv_checks.infer_column_types(lines), join_path(output_folder, "column_types")
    )
    jobs.quarantine_csv_lines(lines, output_folder)


def download(
    spark: SparkSession,
    url: str,
    log_folder: str,
    pull_id: int,
    *,
    offset: int = 0,
    limit: int | None = None,
    between: tuple[str, str] | None = None,
    page_size: int = PAGE_SIZE,
    connections: int = MAX_CONNECTIONS,
):
    """Start or resume a download from the trip API into a log."""
    api = TripApi(url, between)
    n_failed = jobs.download_pull(
        spark, api, log_folder, pull_id, offset, limit, page_size, connections
    ).count()
    if n_failed:
        raise DownloadError(
            f"{n_failed} pages failed; run the same command again to retry them"
        )


def load(
    spark: SparkSession,
    input_folder: str,
    warehouse_folder: str,
    *,
    by_month: bool = False,
    database: str | None = None,
):
    """Build, register and verify the warehouse from CSV exports."""
    jobs.csv_to_warehouse(spark, input_folder, warehouse_folder, by_month, database)


def load_api(
    spark: SparkSession,
    log_folder: str,
    warehouse_folder: str,
    *,
    saved_lines: str | None = None,
    database: str | None = None,
):
    """Add a download log, and a Parquet archive of --saved-lines, to a registered warehouse."""
    lines = create_empty_df(spark, JSON_LINE_SCHEMA)
    if saved_lines:
        lines = read_table(spark, saved_lines, JSON_LINE_SCHEMA)
    jobs.api_to_warehouse(
        jobs.read_log(spark, log_folder), lines, warehouse_folder, database
    )


def reload_month(spark: SparkSession, history: str, warehouse_folder: str, month: str):
    """Overwrite one month (yyyy-MM) of a month-partitioned warehouse from raw trips in Parquet."""
    monthly.reload_month(_read_raw_trips(spark, history), warehouse_folder, month)


def apply_feed(
    spark: SparkSession,
    feed: str,
    warehouse_folder: str,
    *,
    history: str | None = None,
    compact: bool = False,
):
    """Upsert feed records into an incremental warehouse; the first run requires --history."""
    raw_trips = _read_raw_trips(spark, history) if history else None
    records = read_table(spark, feed, FEED_SCHEMA)
    jobs.update_warehouse(records, warehouse_folder, raw_trips, compact)


def refresh(
    spark: SparkSession,
    feed: str,
    warehouse_folder: str,
    output_folder: str,
    *,
    history: str | None = None,
    database: str | None = None,
):
    """Apply feed records, publish the analyses, and write the fleet recommendation changes."""
    raw_trips = _read_raw_trips(spark, history) if history else None
    records = read_table(spark, feed, FEED_SCHEMA)
    changes = jobs.feed_to_published_analyses(
        records, warehouse_folder, output_folder, raw_trips, database
    )
    write_table(changes, join_path(output_folder, "advice_changes"))


def versions(spark: SparkSession, history: str, feed: str, output_folder: str):
    """Write the version history of every trip, with validity intervals and changed fields."""
    records = read_table(spark, feed, FEED_SCHEMA)
    jobs.write_trip_versions(_read_raw_trips(spark, history), records, output_folder)


def merge(spark: SparkSession, history: str, feed: str, output_folder: str):
    """Write the current version of every trip in the history or the feed."""
    records = read_table(spark, feed, FEED_SCHEMA)
    jobs.write_merged_trips(_read_raw_trips(spark, history), records, output_folder)


def publish(
    spark: SparkSession,
    warehouse_folder: str,
    output_folder: str,
    *,
    database: str | None = None,
    refresh: bool = False,
):
    """Run the standard analyses on an existing warehouse and write their results."""
    jobs.publish_analyses(
        spark, warehouse_folder, output_folder, database=database, refresh=refresh
    )


def study(
    spark: SparkSession,
    input_folder: str,
    warehouse_folder: str,
    output_folder: str,
    *,
    database: str | None = None,
):
    """Load CSV exports into the warehouse, run the analyses and produce fleet recommendations."""
    jobs.csv_to_fleet_advice(
        spark, input_folder, warehouse_folder, output_folder, database
    )


def backtest(
    spark: SparkSession, model: str, history: str, cutoff: str, output_folder: str
):
    """Train a model on trips before a cutoff date, and write its predictions and error metrics."""
    MODELS[model](
        parse_timestamps(_read_raw_trips(spark, history)), cutoff, output_folder
    )


def stream(
    spark: SparkSession,
    stream_name: str,
    input_folder: str,
    output_folder: str,
    *,
    interval: str | None = None,
    history: str | None = None,
):
    """Update a streaming table every --interval, or once for all available data."""
    read_stream, start_query = STREAMS[stream_name]
    if start_query is demand.start_demand_vs_history:
        if not history:
            raise SystemExit(f"{stream_name} needs --history")
        start_query = partial(
            start_query, history=parse_timestamps(_read_raw_trips(spark, history))
        )
    start_query(
        read_stream(spark, input_folder), folder=output_folder, interval=interval
    ).wait().show()


COMMANDS = (
    query,
    ingest_csv,
    ingest_json,
    ingest_api_log,
    check_csv,
    download,
    load,
    load_api,
    reload_month,
    apply_feed,
    refresh,
    versions,
    merge,
    publish,
    study,
    backtest,
    stream,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="curbline", description="Taxi trip analytics on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        _add_command_arguments(
            command, subparsers.add_parser(name, help=summary, description=summary)
        )

    arguments = vars(parser.parse_args(argv))
    settings = dict(setting.split("=", 1) for setting in arguments.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("curbline").setLevel(logging.INFO)
    try:
        arguments.pop("command")(build_session(settings=settings), **arguments)
    except (WarehouseError, DownloadError, FileExistsError) as error:
        raise SystemExit(str(error)) from error


def _add_command_arguments(command: Callable, parser: argparse.ArgumentParser) -> None:
    choices = {
        "query_name": discover_queries(),
        "stream_name": STREAMS,
        "model": MODELS,
    }
    parser.set_defaults(command=command)
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        kwargs = {}
        if name in choices:
            kwargs = {
                "choices": choices[name],
                "metavar": name,
                "help": "one of: %(choices)s",
            }
        elif parameter.annotation is bool:
            kwargs = {"action": "store_true"}
        elif parameter.annotation in (int, int | None):
            kwargs = {"type": int}
        elif parameter.annotation == tuple[str, str] | None:
            kwargs = {"nargs": 2, "metavar": ("FIRST", "LAST")}
        if parameter.kind is parameter.KEYWORD_ONLY:
            parser.add_argument(
                f"--{name.replace('_', '-')}", default=parameter.default, **kwargs
            )
        else:
            parser.add_argument(name, **kwargs)


def _read_raw_trips(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, TRIP_SCHEMA)

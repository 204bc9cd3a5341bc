"""Batch jobs that read input folders, write output folders and are safe to rerun."""

from curbline.jobs.download import (
    add_pulls,
    download_pull,
    downloaded_trips,
    read_log,
    resume_downloads,
)
from curbline.jobs.ingest import (
    ingest_api_log,
    ingest_csv,
    ingest_json,
    quarantine_csv_lines,
)
from curbline.jobs.merge import (
    update_warehouse,
    write_merged_trips,
    write_trip_versions,
)
from curbline.jobs.predict import backtest_demand, backtest_durations
from curbline.jobs.publish import publish_analyses
from curbline.jobs.refresh import api_to_warehouse, feed_to_published_analyses
from curbline.jobs.study import csv_to_fleet_advice, csv_to_warehouse

__all__ = [
    "add_pulls",
    "api_to_warehouse",
    "backtest_demand",
    "backtest_durations",
    "csv_to_fleet_advice",
    "csv_to_warehouse",
    "download_pull",
    "downloaded_trips",
    "feed_to_published_analyses",
    "ingest_api_log",
    "ingest_csv",
    "ingest_json",
    "publish_analyses",
    "quarantine_csv_lines",
    "read_log",
    "resume_downloads",
    "update_warehouse",
    "write_merged_trips",
    "write_trip_versions",
]

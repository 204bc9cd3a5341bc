"""Ingest raw files and logs into typed Parquet.

Each job parses its input once and overwrites its output, so rerunning after an interruption neither
drops nor duplicates trips. The CSV and JSON jobs write trips and quarantined records under
``lines``, as described in :mod:`curbline.sources.outcomes`.
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from curbline.sources import api_log, csv_checks, csv_exports
from curbline.sources.json_records import parse_record_lines
from curbline.sources.outcomes import (
    OUTCOME,
    IngestionResult,
    split_by_outcome,
    with_outcome,
)
from curbline.sources.text_files import scan_lines
from curbline.storage.files import join_path, write_table
from curbline.storage.workspace import checkpoint, scratch

_log = logging.getLogger(__name__)


def ingest_csv(
    spark: SparkSession, input_folder: str, output_folder: str
) -> IngestionResult:
    """Load a folder of CSV exports. The ``files`` output table records which were accepted."""
    overview = csv_exports.inspect_exports(spark, input_folder)
    write_table(overview.files, join_path(output_folder, "files"))
    return _write_parsed_lines(
        csv_exports.scan_exports(spark, input_folder, overview), output_folder
    )


def ingest_json(
    spark: SparkSession, input_folder: str, output_folder: str
) -> IngestionResult:
    """Load a folder of saved API records, one JSON object per line."""
    lines = scan_lines(spark, input_folder).select("file_name", "line")
    return _write_parsed_lines(parse_record_lines(lines), output_folder)


def ingest_api_log(log: DataFrame, output_folder: str) -> IngestionResult:
    """Parse a download log and write the ``trips`` and ``missing_pages`` tables."""
    with scratch(log.sparkSession) as materialize:
        parsed = materialize(api_log.parse_bodies(log))
        missing_pages = api_log.find_pages_to_refetch(
            checkpoint(api_log.get_page_status(parsed))
        )
        return IngestionResult(
            write_table(
                api_log.extract_page_trips(parsed), join_path(output_folder, "trips")
            ),
            write_table(missing_pages, join_path(output_folder, "missing_pages")),
        )


def quarantine_csv_lines(lines: DataFrame, output_folder: str) -> DataFrame:
    """Check numbered CSV lines; write malformed ones to ``quarantine`` with location and reason."""
    return write_table(
        csv_checks.find_malformed_lines(lines), join_path(output_folder, "quarantine")
    )


def _write_parsed_lines(parsed: DataFrame, output_folder: str) -> IngestionResult:
    is_trip = F.isnull("fault")
    counters = [
        F.count_if(is_trip).alias("loaded"),
        F.count_if(~is_trip).alias("set_aside"),
    ]
    if "corrupt" in parsed.columns:
        counters.append(
            F.count_if(is_trip & F.col("corrupt")).alias("loaded_but_corrupt")
        )
    observation = Observation()
    lines = with_outcome(parsed.observe(observation, *counters))
    stored_lines = write_table(lines, join_path(output_folder, "lines"), [OUTCOME])
    _log.info("lines stored in %s: %s", output_folder, observation.get)
    return split_by_outcome(stored_lines)

"""Streaming ingestion of API record files."""

from pyspark.sql import DataFrame

from curbline.functions.times import parse_iso_time
from curbline.operators.cleaning import parse_timestamps
from curbline.sources.json_records import parse_record_lines
from curbline.sources.outcomes import OUTCOME, split_by_outcome, with_outcome
from curbline.streaming.sinks import LiveTable, start_appends


def start_json_ingest(
    lines: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Start a stream that appends each JSON ``line`` as a typed trip, keeping other input columns.

    A single query writes trips and rejected lines to separate partitions, so both are always
    committed together.
    """
    parsed_df = parse_timestamps(parse_record_lines(lines), parse_iso_time)
    sink = start_appends(with_outcome(parsed_df), folder, interval, [OUTCOME])
    return LiveTable(sink.queries, lambda: split_by_outcome(sink.read()).trips)

"""Queries that ingest and validate the raw CSV, JSON and API inputs."""

from pyspark.sql import DataFrame, SparkSession

from curbline.jobs import ingest
from curbline.plans import inputs
from curbline.plans import shared_sql as sql
from curbline.schema import LOCATION_COLUMNS
from curbline.sources import api_log, csv_checks, dataset, json_records
from curbline.storage.workspace import checkpoint, new_work_folder

# Inclusive bounds on trip start time for the standard monthly API download.
DOWNLOAD_WINDOW = ("2024-01-01T00:00:00", "2024-01-31T23:59:59")


def ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into one typed table, quarantining malformed input."""
    exports_dir = inputs.restore_csv_exports(spark, data_dir)
    return ingest.ingest_csv(
        spark, exports_dir, new_work_folder(spark, "csv-trips")
    ).trips


CSV_TRIPS_SQL = f"WITH {sql.CSV_LINES} SELECT * FROM csv_records"


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each malformed CSV line with its file name, line number and reason."""
    lines = dataset.read(spark, data_dir, dataset.CSV_LINES)
    return ingest.quarantine_csv_lines(lines, new_work_folder(spark, "csv-quarantine"))


CSV_QUARANTINE_SQL = f"""
WITH {sql.CSV_LINES}
SELECT file_name, line_no, CASE
    WHEN header_width IS DISTINCT FROM 23 THEN 'file_width'
    WHEN len(fields) <> 23 THEN 'line_width'
    WHEN corrupt THEN 'bad_number' END AS reason, line
FROM checked_lines WHERE line <> '' AND reason IS NOT NULL
"""


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map export headers to the standard column names, rejecting those with the wrong column count."""
    return csv_checks.build_header_mapping(
        dataset.read(spark, data_dir, dataset.CSV_LINES)
    )


HEADER_MAPPING_SQL = f"""
WITH {sql.CSV_LINES},
standard AS (SELECT row_number() OVER () AS position, column_name FROM (DESCRIBE taxi_trips)),
headers AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS column_no,
        unnest(fields) AS field, len(fields) = 23 AS accepted
    FROM split_lines WHERE line_no = 1
)
SELECT file_name, column_no, nullif(field, '') AS source_name, column_name, accepted
FROM headers LEFT JOIN standard ON accepted AND position = column_no
"""


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's column types from all its values to detect schema drift."""
    return csv_checks.infer_column_types(
        dataset.read(spark, data_dir, dataset.CSV_LINES)
    )


CSV_COLUMN_TYPES_SQL = rf"""
WITH {sql.CSV_LINES},
cells AS (
    SELECT file_name, line_no, generate_subscripts(fields, 1)::INT AS column_no,
        unnest(fields) AS field
    FROM csv_lines WHERE len(fields) = header_width
),
shapes AS (
    SELECT file_name, column_no, if(line_no > 1, nullif(field, ''), NULL) AS value,
        regexp_full_match(value, '-?\d+') AS whole,
        regexp_full_match(value, '-?\d+(\.\d+)?') AS plain
    FROM cells
)
SELECT file_name, column_no, CASE
    WHEN bool_and(whole) AND count(try_cast(value AS INT)) = count(value) THEN 'int'
    WHEN bool_and(whole) AND count(try_cast(value AS BIGINT)) = count(value) THEN 'bigint'
    WHEN bool_and(plain) THEN 'double'
    ELSE 'string' END AS inferred_type, count(value) AS filled_count
FROM shapes GROUP BY file_name, column_no
"""


def ingest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load saved API records into the same schema as the CSV exports."""
    records_dir = inputs.restore_json_records(spark, data_dir)
    return ingest.ingest_json(
        spark, records_dir, new_work_folder(spark, "json-trips")
    ).trips


JSON_TRIPS_SQL = f"WITH {sql.JSON_RECORDS} SELECT * EXCLUDE (line_id) FROM json_records"


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the API records by counting occurrences of each field and JSON type."""
    return json_records.profile_json_fields(
        dataset.read(spark, data_dir, dataset.JSON_LINES)
    )


JSON_FIELD_CENSUS_SQL = f"""
WITH {sql.JSON_RECORDS}
SELECT field.key AS field_name, CASE
    WHEN field.type = 'VARCHAR' THEN 'string'
    WHEN field.type IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(field.type)
    ELSE 'number' END AS json_type,
    count(*) AS record_count, count(*) / (SELECT count(*) FROM json_objects) AS share
FROM json_objects, LATERAL json_each(record) AS field GROUP BY 1, 2
"""


def ingest_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trips from the download log, skipping failed responses and deduplicating retried pages."""
    log = dataset.read(spark, data_dir, dataset.API_LOG)
    return ingest.ingest_api_log(log, new_work_folder(spark, "api-trips")).trips


API_TRIPS_SQL = f"WITH {sql.API_RECORDS} SELECT * FROM api_records"


def ingest_api_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the downloaded trips that start within ``DOWNLOAD_WINDOW``."""
    log = dataset.read(spark, data_dir, dataset.API_LOG)
    return api_log.extract_trips_between(log, *DOWNLOAD_WINDOW).drop(*LOCATION_COLUMNS)


API_TRIPS_IN_WINDOW_SQL = f"""
WITH {sql.API_RECORDS}
SELECT * FROM (SELECT * EXCLUDE ({sql.LOCATIONS}) REPLACE ({sql.ISO_TIMES}) FROM api_records)
WHERE trip_start_timestamp BETWEEN '{DOWNLOAD_WINDOW[0]}' AND '{DOWNLOAD_WINDOW[1]}'
"""


def api_pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages that a restarted download still has to fetch."""
    log = dataset.read(spark, data_dir, dataset.API_LOG)
    return api_log.find_pages_to_refetch(checkpoint(api_log.get_page_status(log)))


PAGES_TO_REFETCH_SQL = f"""
WITH {sql.API_RECORDS}
SELECT pull_id, page_offset, 'failed' AS reason, count(*) AS attempts,
    last(http_status ORDER BY response_id) AS last_status
FROM trip_api_pages ANTI JOIN good_pages USING (pull_id, page_offset)
GROUP BY pull_id, page_offset
UNION ALL
SELECT pull_id, page_offset + page_limit, 'next', 0, NULL
FROM good_pages
SEMI JOIN (SELECT pull_id, max(page_offset) AS page_offset FROM trip_api_pages GROUP BY pull_id)
    USING (pull_id, page_offset)
WHERE page_limit > 0 AND json_array_length(page) >= page_limit
"""

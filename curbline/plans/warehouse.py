"""Queries that build, write, validate and update the warehouse.

Surrogate key values are not part of a query's contract, so the ``*_WITHOUT_IDS_SQL`` statements
return all the other columns.
"""

from pyspark.sql import DataFrame, SparkSession

from curbline.functions.times import parse_export_time
from curbline.jobs import refresh, study
from curbline.jobs.merge import update_warehouse
from curbline.operators import quality, star
from curbline.plans import inputs
from curbline.plans import shared_sql as sql
from curbline.schema import ROUTE_COLUMNS
from curbline.sources import dataset
from curbline.storage.workspace import new_work_folder
from curbline.warehouse import audit, monthly, store
from curbline.warehouse.catalog import register_warehouse

RELOADED_MONTH = "2024-03"

_TRIP_WITH_IDS = ("trip_id", *star.DETAIL_COLUMNS, *ROUTE_COLUMNS, "trip_seconds")
_TRIP_WITH_IDS += tuple(dimension.id_column for dimension in star.DIMENSIONS)


def company_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each distinct company with a surrogate key."""
    warehouse_dir = new_work_folder(spark, "warehouse")
    return store.write_dimension(
        inputs.history(spark, data_dir), star.COMPANIES, warehouse_dir
    )


COMPANIES_WITHOUT_IDS_SQL = "SELECT DISTINCT company FROM taxi_trips"


def transaction_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each distinct combination of amounts and payment type with a surrogate key."""
    warehouse_dir = new_work_folder(spark, "warehouse")
    return store.write_dimension(
        inputs.history(spark, data_dir), star.TRANSACTIONS, warehouse_dir
    )


TRANSACTIONS_WITHOUT_IDS_SQL = f"WITH {sql.PAYMENTS} SELECT * FROM payments"


def trip_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trip fact table with foreign keys that match the persisted dimensions."""
    warehouse_dir = new_work_folder(spark, "warehouse")
    return store.write_warehouse(inputs.history(spark, data_dir), warehouse_dir).trips


TRIP_FACT_WITHOUT_IDS_SQL = f"WITH {sql.TRIPS} SELECT {sql.FACT_VALUES} FROM trips"


def trip_fact_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip fact table, retaining trips with null company or payment values."""
    history_df = inputs.history(spark, data_dir)
    dimensions = store.write_dimensions(history_df, new_work_folder(spark, "warehouse"))
    return star.trip_fact(history_df, *dimensions, keep_incomplete=True)


COMPLETE_FACT_WITHOUT_IDS_SQL = f"""
WITH {sql.HISTORY}
SELECT {sql.FACT_VALUES} FROM (SELECT * REPLACE ({sql.FILLED_AREAS}) FROM history)
"""


def trip_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the trip fact table by joining both dimensions on their surrogate keys."""
    history_df = inputs.history(spark, data_dir)
    dimensions = store.write_dimensions(history_df, new_work_folder(spark, "warehouse"))
    return star.trip_details(
        star.StarSchema(*dimensions, star.trip_fact(history_df, *dimensions))
    )


TRIP_DETAILS_SQL = f"WITH {sql.TRIPS} SELECT {sql.DETAIL_VALUES} FROM trips"


def warehouse_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the warehouse, read it back and audit its keys."""
    warehouse_dir = new_work_folder(spark, "warehouse")
    store.write_warehouse(inputs.history(spark, data_dir), warehouse_dir)
    return audit.verify_warehouse(store.open_warehouse(spark, warehouse_dir))


KEY_AUDIT_SQL = f"""
WITH {sql.TRIPS}, {sql.PAYMENTS}
SELECT 'company_dim' AS table_name, count(*) AS row_count, count(*) AS company_ids,
    NULL::BIGINT AS transaction_ids, 0::BIGINT AS orphan_rows
FROM ({COMPANIES_WITHOUT_IDS_SQL})
UNION ALL
SELECT 'transaction_fact', count(*), NULL, count(*), 0 FROM payments
UNION ALL
SELECT 'trip_fact', count(*), count(DISTINCT company),
    count(DISTINCT (fare, tips, tolls, extras, payment_type)), 0
FROM trips
"""


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the warehouse tables in the catalog and describe their columns."""
    warehouse_dir = new_work_folder(spark, "warehouse")
    store.write_warehouse(inputs.history(spark, data_dir), warehouse_dir)
    return audit.describe_tables(register_warehouse(spark, warehouse_dir))


_COLUMN_COUNTS = """
SELECT '{table}' AS table_name, column_name, column_no::INT AS column_no,
    (SELECT count(*) FROM ({rows})) AS row_count, filled_count
FROM (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM ({rows}))
    ON COLUMNS(*) INTO NAME column_name VALUE filled_count
)
JOIN (SELECT column_name, row_number() OVER () AS column_no FROM (DESCRIBE {rows}))
    USING (column_name)
"""

TABLE_DESCRIPTION_SQL = "UNION ALL".join(
    _COLUMN_COUNTS.format(table=table, rows=query)
    for table, query in {
        "company_dim": f"SELECT *, 0 AS company_id FROM ({COMPANIES_WITHOUT_IDS_SQL})",
        "transaction_fact": f"SELECT *, 0 AS transaction_id FROM ({TRANSACTIONS_WITHOUT_IDS_SQL})",
        "trip_fact": f"""
            SELECT trip_start_timestamp, trip_end_timestamp, trip_miles,
                0 AS company_id, 0 AS transaction_id,
                * EXCLUDE (trip_start_timestamp, trip_end_timestamp, trip_miles)
            FROM ({TRIP_FACT_WITHOUT_IDS_SQL})""",
    }.items()
)


def csv_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into a registered warehouse and join its fact and dimension tables."""
    exports = inputs.restore_csv_exports(spark, data_dir)
    tables = study.csv_to_warehouse(spark, exports, new_work_folder(spark, "warehouse"))
    return star.join_dimensions(tables).select(
        *star.DETAIL_COLUMNS, *ROUTE_COLUMNS, "trip_seconds"
    )


CSV_TRIP_DETAILS_SQL = f"""
WITH {sql.CSV_TRIPS}
SELECT {sql.DETAIL_VALUES}, pickup_community_area, dropoff_community_area, trip_seconds FROM trips
"""


def warehouse_upsert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from historical trips, upsert the feed, and read the trips back."""
    history_df = dataset.read(spark, data_dir, dataset.HISTORY)
    feed_df = dataset.read(spark, data_dir, dataset.FEED)
    tables = update_warehouse(feed_df, new_work_folder(spark, "warehouse"), history_df)
    return star.join_dimensions(tables).select(*_TRIP_WITH_IDS)


CURRENT_FACT_WITHOUT_IDS_SQL = f"""
WITH {sql.CURRENT_TRIPS}
SELECT trip_id, {sql.DETAIL_VALUES}, {sql.FILLED_AREAS}, trip_seconds
FROM current_trips WHERE {sql.IS_COMPLETE}
"""


def api_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load API pages and saved JSON records into a registered warehouse, deduplicated by trip."""
    api_log_df = dataset.read(spark, data_dir, dataset.API_LOG)
    lines_df = dataset.read(spark, data_dir, dataset.JSON_LINES)
    tables = refresh.api_to_warehouse(
        api_log_df, lines_df, new_work_folder(spark, "warehouse")
    )
    return star.join_dimensions(tables).select(*_TRIP_WITH_IDS)


API_FACT_WITHOUT_IDS_SQL = f"""
WITH {sql.API_RECORDS}, {sql.JSON_RECORDS},
records AS (
    SELECT api_records.*, fetched_at, response_id
    FROM api_records JOIN good_pages USING (pull_id, page_offset) WHERE trip_id IS NOT NULL
    UNION ALL BY NAME
    FROM json_records
),
current_trips AS (
    SELECT DISTINCT ON (trip_id) * REPLACE ({sql.ISO_TIMES}) FROM records
    ORDER BY trip_id, fetched_at DESC NULLS LAST, response_id DESC, record_index DESC, line_id DESC
)
SELECT trip_id, {sql.DETAIL_VALUES}, {sql.FILLED_AREAS}, trip_seconds
FROM current_trips WHERE {sql.IS_COMPLETE}
"""


def warehouse_month_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table partitioned by month, reload one partition, and summarize each month."""
    warehouse_dir = new_work_folder(spark, "warehouse")
    store.write_warehouse(inputs.history(spark, data_dir), warehouse_dir, by_month=True)
    source_df = dataset.read(spark, data_dir, dataset.HISTORY)
    tables = monthly.reload_month(
        source_df, warehouse_dir, RELOADED_MONTH, parse_export_time
    )
    return monthly.summarize_months(tables.trips)


MONTH_SUMMARY_SQL = f"""
WITH {sql.TRIPS}
SELECT strftime(trip_start_timestamp, '%Y-%m') AS trip_month, count(*) AS trip_count,
    sum(trip_miles) AS total_miles,
    min(trip_start_timestamp) AS first_start, max(trip_start_timestamp) AS last_start
FROM trips GROUP BY ALL
"""


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily raw row counts with the trip fact table, counting dropped rows by reason."""
    return quality.reconcile_by_day(inputs.history(spark, data_dir))


RECONCILIATION_SQL = f"""
WITH {sql.HISTORY}
SELECT trip_start_timestamp::DATE AS trip_date, count(*) AS raw_rows,
    count(*) FILTER (company IS NULL) AS lost_company,
    count(*) FILTER (company IS NOT NULL AND NOT complete) AS lost_payment,
    count(*) FILTER (complete) AS fact_rows,
    count(*) - count(DISTINCT trip_id) AS repeated_rows,
    coalesce(sum(fare) FILTER (NOT complete), 0) AS lost_fare
FROM (SELECT *, {sql.IS_COMPLETE} AS complete FROM history) GROUP BY ALL
"""

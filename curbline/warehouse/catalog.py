"""Register warehouse tables in the Spark catalog so that they can be queried with SQL."""

from pyspark.sql import SparkSession

from curbline.operators.star import FACT_COLUMNS, FACT_TABLE, StarSchema
from curbline.schema import MONTH
from curbline.storage.buckets import register_external_table
from curbline.storage.files import join_path, qualify_path
from curbline.warehouse.store import (
    WarehouseError,
    supports_incremental_loads,
    open_warehouse,
    get_versioned_fact,
)
from curbline.warehouse.upserts import UpsertTable

_VIEW_COMMENT = "The current trips of a warehouse that takes incremental loads"


def register_warehouse(
    spark: SparkSession, folder: str, database: str | None = None
) -> StarSchema:
    """Register the three warehouse tables under ``folder`` in the catalog and return them.

    For an incremental warehouse, the fact table is registered as a view of the current snapshot,
    backed by ``trip_fact_base``. Register it again after each load.

    An existing external table with the same name is dropped first, leaving its files in place.
    A name conflict with a managed table raises an error, because dropping it would delete its data.
    """
    tables = open_warehouse(spark, folder).tables()
    quoted_database = _quote_identifier(database or spark.catalog.currentDatabase())
    full_names = {table: f"{quoted_database}.{table}" for table in tables}
    base_table = (
        f"{full_names[FACT_TABLE]}_base"
        if supports_incremental_loads(spark, folder)
        else None
    )
    existing = filter(
        spark.catalog.tableExists, filter(None, [*full_names.values(), base_table])
    )
    for statement in [_build_drop_statement(spark, name) for name in existing]:
        spark.sql(statement)

    for table, name in full_names.items():
        if table == FACT_TABLE and base_table:
            _create_view(get_versioned_fact(spark, folder), name, base_table)
        else:
            partition_clause = (
                f"PARTITIONED BY ({MONTH})" if MONTH in tables[table].columns else ""
            )
            register_external_table(
                spark,
                name,
                join_path(folder, table),
                tables[table].schema,
                partition_clause,
            )
            if partition_clause:
                spark.catalog.recoverPartitions(name)
    return StarSchema(*(spark.table(name) for name in full_names.values()))


def _build_drop_statement(spark: SparkSession, name: str) -> str:
    table = spark.catalog.getTable(name)
    if table.tableType == "EXTERNAL":
        return f"DROP TABLE {name}"
    if table.tableType == "VIEW" and table.description == _VIEW_COMMENT:
        return f"DROP VIEW {name}"
    raise WarehouseError(
        f"{name} is not an external table; register in another database"
    )


def _create_view(fact_table: UpsertTable, view_name: str, base_table: str) -> None:
    spark, (base_path, *delta_paths) = fact_table.spark, fact_table.current_folders()
    register_external_table(
        spark, base_table, base_path, fact_table.schema, fact_table.buckets.clause
    )
    columns = ", ".join(["trip_id", *FACT_COLUMNS])
    snapshot_sql = f"SELECT {columns} FROM {base_table}"
    if delta_paths:
        scans = (
            f"SELECT * FROM parquet.{_quote_identifier(qualify_path(spark, path))}"
            for path in delta_paths
        )
        snapshot_sql = f"""
            WITH changes AS ({" UNION ALL ".join(scans)})
            {snapshot_sql} ANTI JOIN changes USING (trip_id)
            UNION ALL
            SELECT {columns} FROM (
                SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY version DESC) AS age
                FROM changes
            ) WHERE age = 1"""
    view_sql = f"SELECT * FROM ({snapshot_sql}) WHERE company_id IS NOT NULL"
    spark.sql(f"CREATE VIEW {view_name} COMMENT '{_VIEW_COMMENT}' AS {view_sql}")


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"

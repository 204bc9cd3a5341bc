"""Data quality and referential integrity checks for warehouse tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.operators.joins import broadcast_if_small, skew_aware_join
from curbline.operators.rows import union_all
from curbline.operators.star import DIMENSIONS, FACT_TABLE, StarSchema
from curbline.storage.workspace import checkpoint
from curbline.warehouse.store import WarehouseError

_ID_COLUMNS = [dimension.id_column for dimension in DIMENSIONS]


def audit_keys(star: StarSchema) -> DataFrame:
    """Return the row count, distinct id counts and orphan row count for each table."""
    counts_df = checkpoint(_aggregate_id_counts(star))
    n_orphans = _count_orphans(star) if counts_df.first()["unresolved_ids"] else 0

    def summarize(
        table: str, role: str, id_columns: list[str], orphan_rows: int = 0
    ) -> Column:
        id_counts = {name: F.col(f"{name}_{role}.ids") for name in id_columns}
        return F.struct(
            F.lit(table).alias("table_name"),
            F.col(f"{id_columns[0]}_{role}.rows").alias("row_count"),
            *(
                id_counts.get(name, F.lit(None)).cast("long").alias(f"{name}s")
                for name in _ID_COLUMNS
            ),
            F.lit(orphan_rows).cast("long").alias("orphan_rows"),
        )

    dim_stats = [summarize(dim.table, "defined", [dim.id_column]) for dim in DIMENSIONS]
    return counts_df.select(
        F.inline(
            F.array(*dim_stats, summarize(FACT_TABLE, "used", _ID_COLUMNS, n_orphans))
        )
    )


def verify_warehouse(star: StarSchema) -> DataFrame:
    """Run :func:`audit_keys` and raise :class:`WarehouseError` on duplicate or orphaned ids."""
    report_df = audit_keys(star)
    id_count = F.coalesce("company_ids", "transaction_ids")
    has_duplicate_ids = (F.col("table_name") != FACT_TABLE) & (
        id_count != F.col("row_count")
    )
    failures = report_df.filter(
        has_duplicate_ids | (F.col("orphan_rows") > 0)
    ).collect()
    if failures:
        raise WarehouseError(
            f"the warehouse is inconsistent: {[row.asDict() for row in failures]}"
        )
    return report_df


def verify_trips(star: StarSchema) -> None:
    """Run :func:`verify_warehouse` on a small trip batch and the dimension rows it references."""
    referenced_ids = {
        name: checkpoint(star.trips.select(name).distinct()) for name in _ID_COLUMNS
    }
    referenced_dimensions = (
        dim_df.join(broadcast_if_small(referenced_ids[name]), name, "left_semi")
        for name, dim_df in zip(
            _ID_COLUMNS, (star.companies, star.transactions), strict=True
        )
    )
    verify_warehouse(StarSchema(*referenced_dimensions, star.trips))


def describe_tables(star: StarSchema) -> DataFrame:
    """Return each column's position and non-null count, using a full scan of all three tables."""
    return union_all(_describe_table(name, df) for name, df in star.tables().items())


def _aggregate_id_counts(star: StarSchema) -> DataFrame:
    """Return one row of counts for ids ``defined`` in dimensions and ``used`` in the fact table.

    A single aggregation groups all occurrences of an id, so each table is scanned once, with no join.
    """

    def unpivot_ids(table_name: str, df: DataFrame) -> DataFrame:
        ids_df = df.unpivot(
            [], [name for name in _ID_COLUMNS if name in df.columns], "kind", "id"
        )
        return ids_df.withColumn("in_fact", F.lit(table_name == FACT_TABLE))

    def count_ids(id_column: str, role: str) -> Column:
        n_rows = F.when(F.col("kind") == id_column, F.col(role))
        n_ids = F.count(F.when(n_rows > 0, F.col("id"))).alias("ids")
        return F.struct(F.zeroifnull(F.sum(n_rows)).alias("rows"), n_ids).alias(
            f"{id_column}_{role}"
        )

    return (
        union_all(unpivot_ids(name, df) for name, df in star.tables().items())
        .groupBy("kind", "id")
        .agg(
            F.count_if(~F.col("in_fact")).alias("defined"),
            F.count_if("in_fact").alias("used"),
        )
        .agg(
            F.count_if((F.col("defined") == 0) | F.isnull("id")).alias(
                "unresolved_ids"
            ),
            *(
                count_ids(name, role)
                for name in _ID_COLUMNS
                for role in ("defined", "used")
            ),
        )
    )


def _count_orphans(star: StarSchema) -> int:
    matched_df = star.trips
    for id_column, dim_df in zip(
        _ID_COLUMNS, (star.companies, star.transactions), strict=True
    ):
        matched_df = skew_aware_join(
            matched_df, dim_df.select(id_column).distinct(), [id_column]
        )
    return star.trips.count() - matched_df.count()


def _describe_table(table_name: str, df: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.count("*").alias("row_count"),
            F.count(column).alias("filled_count"),
        )
        for position, column in enumerate(df.columns, start=1)
    ]
    stats_df = df.agg(F.array(*column_stats).alias("columns"))
    return stats_df.select(F.lit(table_name).alias("table_name"), F.inline("columns"))

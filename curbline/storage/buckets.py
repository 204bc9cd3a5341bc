"""Bucketed Parquet tables, which can be joined on the bucket key without a shuffle.

Spark keeps bucket metadata only in its catalog, so an external table is registered temporarily for
the write or to plan the scan. Dropping it leaves the data files intact.
"""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbline.session import setting
from curbline.storage import files


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` bucket files, hash-partitioned and sorted by ``key``."""

    key: tuple[str, ...]
    count: int

    @property
    def clause(self) -> str:
        """The bucketing clause for ``CREATE TABLE``."""
        key = ", ".join(self.key)
        return f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.count} BUCKETS"

    def write(self, df: DataFrame, folder: str) -> DataFrame:
        """Write ``df`` like :func:`~curbline.storage.files.write_table`, using this bucket spec."""
        spark = df.sparkSession
        files.ensure_overwritable(spark, folder)
        writer = df.repartition(self.count, *self.key).write.options(
            **files.WRITE_OPTIONS
        )
        with _temp_table_name(spark) as table_name:
            writer.bucketBy(self.count, *self.key).sortBy(*self.key).saveAsTable(
                table_name,
                "parquet",
                "overwrite",
                path=files.qualify_path(spark, folder),
            )
        return self.read(spark, folder, df.schema)

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        """Read a table that was written with this bucket spec."""
        with _temp_table_name(spark) as table_name:
            register_external_table(spark, table_name, folder, schema, self.clause)
            return spark.table(table_name)


def use_bucket_ordering(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which joins reuse bucket sort order; by default Spark re-sorts."""
    return setting(spark, "spark.sql.legacy.bucketedTableScan.outputOrdering", "true")


def register_external_table(
    spark: SparkSession,
    table_name: str,
    folder: str,
    schema: StructType,
    layout: str = "",
) -> None:
    """Register a Parquet directory in the catalog as an external table under an unused name."""
    location = (
        files.qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    )
    columns_ddl = schema.toNullable().toDDL()
    spark.sql(
        f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet {layout} LOCATION '{location}'"
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

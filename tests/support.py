"""Test data builders and result assertions."""

import csv
import io
import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbline.operators.cleaning import parse_timestamps
from curbline.schema import TRIP_COLUMNS, TRIP_SCHEMA
from curbline.sources import dataset

ID_COLUMNS = ("company_id", "transaction_id")

_DEFAULT_TRIP = dict.fromkeys(TRIP_COLUMNS) | {
    "taxi_id": "cab",
    "trip_seconds": 600,
    "trip_miles": 2.0,
    "pickup_community_area": 8,
    "dropoff_community_area": 32,
    "fare": 10.0,
    "tips": 0.0,
    "tolls": 0.0,
    "extras": 0.0,
    "payment_type": "Cash",
    "company": "A",
}
_NOON = datetime(2024, 1, 1, 12)
_COLUMN_ALIASES = {
    "seconds": "trip_seconds",
    "miles": "trip_miles",
    "pickup": "pickup_community_area",
    "dropoff": "dropoff_community_area",
}


def make_trip(
    trip_id: str = "t", start=_NOON, end=_NOON, layout="%m/%d/%Y %I:%M:%S %p", **values
):
    """Build a raw trip with ``values`` as overrides. Times may be datetimes, strings or None."""
    start, end = (
        t.strftime(layout) if isinstance(t, datetime) else t for t in (start, end)
    )
    overrides = {
        _COLUMN_ALIASES.get(name, name): value for name, value in values.items()
    }
    timestamps = {"trip_start_timestamp": start, "trip_end_timestamp": end}
    return _DEFAULT_TRIP | {"trip_id": trip_id} | timestamps | overrides


def record(feed_seq: int, trip_id: str = "t", received_at: datetime = _NOON, **values):
    """Build a feed record with ``values`` as overrides."""
    fields = make_trip(trip_id, layout="%Y-%m-%dT%H:%M:%S.000", **values)
    return {"feed_seq": feed_seq, "received_at": received_at} | fields


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def create_typed_trips_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return parse_timestamps(create_df(spark, rows, TRIP_SCHEMA))


def write_parquet(path: Path, rows: Iterable[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def write_dataset(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write a Parquet dataset and return its directory. Omitted tables are written empty."""
    for name, schema in dataset.SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def csv_line(values: Iterable, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
    return buffer.getvalue()


def write_export(
    path: Path, trips: Iterable[dict], quoting: int = csv.QUOTE_MINIMAL
) -> None:
    rows = [TRIP_COLUMNS, *(row.values() for row in trips)]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(csv_line(row, quoting) + "\n" for row in rows), encoding="utf-8"
    )


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a dataset directory."""
    with duckdb.connect() as connection:
        for name in dataset.SCHEMAS:
            path = Path(dataset.path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(query))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that DataFrames, Arrow tables or lists have equal rows, within float tolerance."""
    actual, expected = (
        r if isinstance(r, list) else collect_rows(r) for r in (actual, expected)
    )
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected, strict=True):
        matches = got == wanted or (
            len(got) == len(wanted) and all(map(_values_match, got, wanted))
        )
        assert matches, f"{got} instead of {wanted}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str, ordered=False) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, expected, ordered)


def fail(*arguments, **options):
    """Raise ``InterruptedError`` to simulate a job failing at the patched step."""
    raise InterruptedError("stopped by the test")


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        stack.extend(node.children().apply(i) for i in range(node.children().size()))
    return total


def with_read_counter(df: DataFrame, rows_read: Accumulator) -> DataFrame:
    """Wrap ``df`` so that each evaluation adds the number of rows read to ``rows_read``."""

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and count the Spark jobs that it starts."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc._jsc.sc().statusTracker().getJobIdsForTag(tag))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    rounded = (
        float(f"{value:.8g}") if isinstance(value, float) else value for value in row
    )
    return tuple((value is not None, value) for value in rounded)

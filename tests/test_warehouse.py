"""Tests for loading, registering, auditing and updating the warehouse."""

import json
import random
import re
from datetime import datetime
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from curbline import jobs
from curbline.functions.keys import surrogate_key
from curbline.functions.times import parse_time
from curbline.jobs.publish import STANDARD_ANALYSES
from curbline.operators import demand, star
from curbline.plans import inputs
from curbline.plans.reports import ANALYSIS_SQL
from curbline.plans.warehouse import CURRENT_FACT_WITHOUT_IDS_SQL
from curbline.schema import (
    API_LOG_SCHEMA,
    FEED_SCHEMA,
    JSON_LINE_SCHEMA,
    MONTH,
    ROUTE_COLUMNS,
    TRIP_SCHEMA,
)
from curbline.sources import dataset
from curbline.storage import workspace
from curbline.warehouse import audit, incremental, monthly, store
from curbline.warehouse.catalog import register_warehouse
from curbline.warehouse.store import WarehouseError, open_warehouse, write_warehouse
from tests.support import (
    ID_COLUMNS,
    assert_matches_sql,
    assert_rows,
    with_read_counter,
    fail,
    create_df,
    get_physical_plan,
    record,
    collect_rows,
    settings,
    make_trip,
    create_typed_trips_df,
)

MULTI_MONTH_TRIPS = [
    make_trip("december", datetime(2023, 12, 31, 23, 45)),
    make_trip("january", datetime(2024, 1, 1)),
    make_trip("march", datetime(2024, 3, 31, 23, 45)),
    make_trip("undated", None),
]


def get_parquet_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


def test_surrogate_keys_are_independent_of_order_duplicates_and_partitioning(
    spark, awkward_data
):
    trips_df = inputs.history(spark, awkward_data)
    shuffled_df = (
        trips_df.union(trips_df)
        .repartition(5, "fare")
        .sortWithinPartitions(F.desc("trip_id"))
    )
    for build_table in (star.company_dim, star.transaction_fact):
        assert_rows(build_table(shuffled_df), build_table(trips_df))


def test_surrogate_keys_stay_unique_on_hash_collision(spark, tmp_path, monkeypatch):
    def colliding_surrogate_key(*columns, salt=0):
        key = surrogate_key(*columns, salt=salt)
        return key if salt else F.pmod(key, F.lit(2))

    monkeypatch.setattr(star, "surrogate_key", colliding_surrogate_key)
    history_rows = [
        make_trip(f"h{n}", company=f"c{n}", fare=float(n)) for n in range(5)
    ]
    feed_rows = [
        record(n, f"f{n}", company=f"c{n}", fare=float(n)) for n in range(3, 9)
    ]
    initial_tables = write_warehouse(
        create_typed_trips_df(spark, history_rows), tmp_path / "before"
    )

    updated_tables = jobs.update_warehouse(
        create_df(spark, feed_rows, FEED_SCHEMA),
        tmp_path / "after",
        create_df(spark, history_rows, TRIP_SCHEMA),
    )

    expected = [
        (row["trip_id"], row["company"], row["fare"])
        for row in history_rows + feed_rows
    ]
    assert_rows(
        star.join_dimensions(updated_tables).select("trip_id", "company", "fare"),
        expected,
    )
    assert set(collect_rows(initial_tables.companies)) < set(
        collect_rows(updated_tables.companies)
    )


def test_interrupted_load_blocks_reads_until_rerun(spark, tmp_path, monkeypatch):
    with pytest.raises(WarehouseError, match="no loaded warehouse"):
        open_warehouse(spark, tmp_path)
    write_warehouse(create_typed_trips_df(spark, [make_trip(company="old")]), tmp_path)
    trips_df = create_typed_trips_df(spark, [make_trip(company="new")] * 2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "trip_fact", fail)
        write_warehouse(trips_df, tmp_path)
    with pytest.raises(WarehouseError, match="run it again"):
        open_warehouse(spark, tmp_path)

    write_warehouse(trips_df, tmp_path)
    details_df = star.trip_details(open_warehouse(spark, tmp_path))
    assert collect_rows(details_df.select("company")) == [("new",), ("new",)]


def test_audit_detects_orphaned_rows_and_duplicate_keys(spark, tmp_path):
    trips = [
        make_trip(),
        make_trip(company="B"),
        make_trip(company="B", fare=1.0),
        make_trip(fare=1.0),
        make_trip(fare=1.0),
    ]
    valid_tables = write_warehouse(create_typed_trips_df(spark, trips), tmp_path)
    with_orphans = star.StarSchema(
        valid_tables.companies.filter("company = 'A'"),
        valid_tables.transactions.filter("fare > 1"),
        valid_tables.trips,
    )
    assert ("trip_fact", 5, 2, 2, 4) in collect_rows(audit.audit_keys(with_orphans))
    with_duplicates = star.StarSchema(
        valid_tables.companies.union(valid_tables.companies),
        valid_tables.transactions,
        valid_tables.trips,
    )
    for invalid_tables, table_name in (
        (with_orphans, "trip_fact"),
        (with_duplicates, "company_dim"),
    ):
        with pytest.raises(WarehouseError, match=table_name):
            audit.verify_warehouse(invalid_tables)


def test_reregistering_updates_table_locations_without_modifying_files(spark, tmp_path):
    first_dir = tmp_path / "first"
    second_dir = tmp_path / "it's second"
    write_warehouse(create_typed_trips_df(spark, [make_trip()]), first_dir)
    write_warehouse(
        create_typed_trips_df(spark, MULTI_MONTH_TRIPS), second_dir, by_month=True
    )
    mtimes_before = get_parquet_mtimes(tmp_path)
    for warehouse_dir, expected_count in (
        (first_dir, 1),
        (second_dir, 4),
        (second_dir, 4),
    ):
        register_warehouse(spark, warehouse_dir)
        assert (
            spark.sql("FROM trip_fact JOIN company_dim USING (company_id)").count()
            == expected_count
        )
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_registering_does_not_drop_managed_table(spark, tmp_path):
    write_warehouse(create_typed_trips_df(spark, [make_trip()]), tmp_path)
    spark.sql("CREATE DATABASE occupied")
    spark.range(3).write.saveAsTable("occupied.trip_fact")
    with pytest.raises(WarehouseError, match="not an external table"):
        register_warehouse(spark, tmp_path, "occupied")
    assert spark.table("occupied.trip_fact").count() == 3


def test_reload_month_overwrites_only_target_partition(spark, tmp_path):
    write_warehouse(
        create_typed_trips_df(spark, MULTI_MONTH_TRIPS), tmp_path, by_month=True
    )
    january_mtimes = get_parquet_mtimes(tmp_path / "trip_fact" / f"{MONTH}=2024-01")
    source_rows = [
        make_trip("new", datetime(2024, 3, 1), company="newcomer"),
        make_trip("iso", "2024-03-10T02:30:00"),
        make_trip("other-year", datetime(2023, 3, 5)),
        make_trip("april", datetime(2024, 4, 1)),
    ]

    monthly.reload_month(create_typed_trips_df(spark, source_rows), tmp_path, "2023-12")
    for _ in range(2):
        tables = monthly.reload_month(
            create_df(spark, source_rows, TRIP_SCHEMA), tmp_path, "2024-03"
        )

    assert_rows(
        tables.trips.groupBy(MONTH).count(), [(None, 1), ("2024-01", 1), ("2024-03", 2)]
    )
    assert (
        january_mtimes
        and get_parquet_mtimes(tmp_path / "trip_fact" / f"{MONTH}=2024-01")
        == january_mtimes
    )
    audit.verify_warehouse(tables)
    trend_df = demand.daily_trend(tables.trips)
    assert f"PartitionFilters: [isnotnull({MONTH}" in get_physical_plan(trend_df)


def test_reload_month_supports_custom_timestamp_format(spark, tmp_path):
    for _ in range(2):
        write_warehouse(
            create_typed_trips_df(spark, MULTI_MONTH_TRIPS * 4).repartition(4),
            tmp_path,
            by_month=True,
        )
        (tmp_path / "trip_fact" / "_SUCCESS").unlink()
    assert len(get_parquet_mtimes(tmp_path / "trip_fact")) == len(MULTI_MONTH_TRIPS)
    source_df = create_df(spark, [make_trip(start="25.03.2024 10:00")], TRIP_SCHEMA)
    parse_day_first = partial(parse_time, layout="dd.MM.yyyy HH:mm")
    tables = monthly.reload_month(source_df, tmp_path, "2024-03", parse_day_first)
    assert tables.trips.filter(f"{MONTH} = '2024-03'").count() == 1


def test_interrupted_month_reload_blocks_reloading_other_months(
    spark, tmp_path, monkeypatch
):
    trips_df = create_typed_trips_df(spark, MULTI_MONTH_TRIPS)
    write_warehouse(trips_df, tmp_path, by_month=True)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(monthly, "write_table", fail)
        monthly.reload_month(trips_df, tmp_path, "2024-03")
    with pytest.raises(WarehouseError, match="still loading 2024-03"):
        monthly.reload_month(trips_df, tmp_path, "2024-01")
    assert monthly.reload_month(trips_df, tmp_path, "2024-03").trips.count() == 4

    write_warehouse(trips_df, tmp_path)
    with pytest.raises(WarehouseError, match="not stored by month"):
        monthly.reload_month(trips_df, tmp_path, "2024-03")


def test_incremental_load_handles_split_replayed_and_out_of_order_batches(
    spark, tmp_path, awkward_data
):
    history_df = dataset.read(spark, awkward_data, dataset.HISTORY)
    records = dataset.read(spark, awkward_data, dataset.FEED).toArrow().to_pylist()
    random.Random(4).shuffle(records)
    for batch in (records[:150], records[150:], records[100:200]):
        tables = jobs.update_warehouse(
            create_df(spark, batch, FEED_SCHEMA), tmp_path, history_df
        )
    trips_df = star.join_dimensions(tables).select(
        "trip_id", *star.DETAIL_COLUMNS, *ROUTE_COLUMNS, "trip_seconds"
    )
    assert_matches_sql(trips_df, CURRENT_FACT_WITHOUT_IDS_SQL, awkward_data)


def test_load_scans_feed_once_and_reads_do_not_shuffle_history(spark, tmp_path):
    history_df = create_df(spark, [make_trip(f"t{n}") for n in range(50)], TRIP_SCHEMA)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    feed_df = create_df(
        spark, [record(1, "t1", fare=None), record(2, "t2", miles=7.0)], FEED_SCHEMA
    )
    no_broadcast_or_aqe_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    updated_tables = jobs.update_warehouse(
        feed_df.mapInArrow(count_rows, FEED_SCHEMA), tmp_path, history_df
    )
    assert rows_read.value == 2
    with settings(spark, no_broadcast_or_aqe_conf):
        for tables in (updated_tables, register_warehouse(spark, tmp_path)):
            plan_above_history_scan = re.search(
                "(?s)LeftAnti(.*?)FileScan", get_physical_plan(tables.trips)
            )[1]
            assert "Exchange" not in plan_above_history_scan
            assert collect_rows(
                tables.trips.agg(F.count("*"), F.max("trip_miles"))
            ) == [(49, 7.0)]


def test_first_incremental_load_stages_records_once(spark, tmp_path, monkeypatch):
    history_rows = [make_trip(None), make_trip("kept"), make_trip("removed")] * 2
    feed_rows = [
        record(1, None, miles=3.0),
        record(2, "removed", fare=None),
        record(3, "new"),
    ] * 2
    incremental.load_history(create_typed_trips_df(spark, history_rows), tmp_path)
    monkeypatch.setattr(workspace, "write_table", Mock(wraps=workspace.write_table))
    tables = jobs.update_warehouse(create_df(spark, feed_rows, FEED_SCHEMA), tmp_path)
    expected = [(None, 2.0), (None, 3.0), ("kept", 2.0), ("new", 2.0)]
    assert_rows(tables.trips.select("trip_id", "trip_miles"), expected)
    assert workspace.write_table.call_count == 1


def test_referenced_dimension_members_are_computed_once(spark, tmp_path):
    tables = write_warehouse(create_typed_trips_df(spark, MULTI_MONTH_TRIPS), tmp_path)
    trips_df = create_typed_trips_df(
        spark, [make_trip(), make_trip(company=None), make_trip(company="")] * 2
    )
    build_rows_read, audit_rows_read = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )
    instrumented_df = with_read_counter(trips_df, build_rows_read)
    new_members_df = star.build_new_dimension_members(
        instrumented_df, star.COMPANIES, known=tables.companies
    )
    assert_rows(new_members_df.select("company"), [(None,), ("",)])
    fact_df = with_read_counter(tables.trips, audit_rows_read)
    audit.verify_trips(star.StarSchema(tables.companies, tables.transactions, fact_df))
    assert (build_rows_read.value, audit_rows_read.value) == (
        6,
        3 * len(MULTI_MONTH_TRIPS),
    )


def test_api_responses_and_json_lines_load_in_any_order(spark, tmp_path):
    def run_load(pages=(), lines=()):
        responses = (
            {
                "response_id": n,
                "pull_id": n,
                "page_offset": 0,
                "page_limit": 9,
                "http_status": 200,
            }
            | {
                "fetched_at": datetime(2024, 5, 1, microsecond=microsecond),
                "body": json.dumps(body),
            }
            for n, microsecond, body in pages
        )
        json_lines = (
            {"line_id": n, "file_name": "a", "line": json.dumps(line)}
            for n, line in lines
        )
        api_log_df = create_df(spark, responses, API_LOG_SCHEMA)
        return jobs.api_to_warehouse(
            api_log_df, create_df(spark, json_lines, JSON_LINE_SCHEMA), tmp_path
        )

    run_load(
        pages=[
            (
                1,
                9,
                [
                    make_trip("a", fare=1),
                    make_trip("a", fare=2),
                    make_trip("gone", fare=None),
                ],
            )
        ]
    )
    tables = run_load(
        pages=[(2, 8, [make_trip("a", fare=3), "stray"]), (3, 8, {"error": True})],
        lines=[
            (1, make_trip("gone")),
            (3, make_trip("b", fare=5)),
            (2, make_trip("b", fare=4)),
            (4, {}),
        ],
    )
    assert_rows(
        star.join_dimensions(tables).select("trip_id", "fare"), [("a", 2.0), ("b", 5.0)]
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/ingest/quarantine")
    expected_errors = [(2, None, "not_an_object"), (None, 4, "no_trip_id")]
    assert_rows(
        quarantine_df.select("response_id", "line_id", "fault"), expected_errors
    )
    assert spark.read.parquet(f"{tmp_path}/ingest/missing_pages").first().pull_id == 3


def test_refresh_interrupted_after_load_still_uses_history_as_baseline(spark, tmp_path):
    history_df = create_df(spark, [make_trip("moved", pickup=8)], TRIP_SCHEMA)
    feed_df = create_df(spark, [record(1, "moved", pickup=9)], FEED_SCHEMA)
    warehouse_dir = tmp_path / "warehouse"
    output_dir = tmp_path / "results"
    jobs.update_warehouse(feed_df, warehouse_dir, history_df)
    mtimes_before = get_parquet_mtimes(warehouse_dir)
    assert_rows(
        jobs.feed_to_published_analyses(feed_df, warehouse_dir, output_dir, history_df),
        [(8, 12, 1, 0, "Maintain fleet", None), (9, 12, 0, 1, None, "Maintain fleet")],
    )
    assert get_parquet_mtimes(warehouse_dir) == mtimes_before
    assert set(STANDARD_ANALYSES) < {path.name for path in output_dir.iterdir()}


def test_deleted_trip_stays_deleted_after_compaction(spark, tmp_path):
    history_df = create_df(
        spark, [make_trip("kept"), make_trip("removed")], TRIP_SCHEMA
    )
    newer_record = record(9, "removed", company=None)
    older_record = record(5, "removed")
    compacted_tables = jobs.update_warehouse(
        create_df(spark, [newer_record], FEED_SCHEMA), tmp_path, history_df, True
    )
    assert "Join" not in get_physical_plan(compacted_tables.trips)
    tables = jobs.update_warehouse(
        create_df(spark, [older_record], FEED_SCHEMA), tmp_path
    )
    assert collect_rows(tables.trips.select("trip_id")) == [("kept",)]


def test_incremental_load_requires_history(spark, tmp_path):
    with pytest.raises(WarehouseError, match="history"):
        jobs.update_warehouse(create_df(spark, [record(1)], FEED_SCHEMA), tmp_path)


def test_full_load_and_incremental_warehouses_do_not_overwrite_each_other(
    spark, tmp_path
):
    history_df = create_df(spark, [make_trip()], TRIP_SCHEMA)
    feed_df = create_df(spark, [], FEED_SCHEMA)
    write_warehouse(create_typed_trips_df(spark, [make_trip()]), tmp_path / "plain")
    jobs.update_warehouse(feed_df, tmp_path / "following", history_df)
    mtimes_before = get_parquet_mtimes(tmp_path)

    with pytest.raises(WarehouseError, match="without trip ids"):
        jobs.update_warehouse(feed_df, tmp_path / "plain", history_df)
    with pytest.raises(FileExistsError):
        write_warehouse(
            create_typed_trips_df(spark, [make_trip()]), tmp_path / "following"
        )
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_published_results_match_standalone_queries(spark, tmp_path, awkward_data):
    trips_df = inputs.history(spark, awkward_data)
    results = jobs.publish_analyses(
        spark, tmp_path / "warehouse", tmp_path / "results", trips_df
    )
    assert list(results) == list(ANALYSIS_SQL)
    for name, expected_sql in ANALYSIS_SQL.items():
        assert_matches_sql(results[name].drop(*ID_COLUMNS), expected_sql, awkward_data)


def test_publishing_resumes_after_interruption_and_refreshes_after_new_load(
    spark, tmp_path
):
    warehouse_dir = tmp_path / "warehouse"
    output_dir = tmp_path / "results"
    count_trips = STANDARD_ANALYSES["trip_count"]
    write_warehouse(create_typed_trips_df(spark, [make_trip()]), warehouse_dir)
    with pytest.raises(InterruptedError):
        jobs.publish_analyses(
            spark,
            warehouse_dir,
            output_dir,
            analyses={"done": count_trips, "open": fail},
        )
    completed_mtimes = get_parquet_mtimes(output_dir / "done")

    analyses = {"done": count_trips, "open": count_trips}
    results = jobs.publish_analyses(
        spark,
        warehouse_dir,
        output_dir,
        create_typed_trips_df(spark, [make_trip()]),
        analyses,
    )
    assert (
        completed_mtimes and get_parquet_mtimes(output_dir / "done") == completed_mtimes
    )
    assert [collect_rows(result_df) for result_df in results.values()] == [
        [(1,)],
        [(1,)],
    ]

    results = jobs.publish_analyses(
        spark,
        warehouse_dir,
        output_dir,
        create_typed_trips_df(spark, MULTI_MONTH_TRIPS),
        analyses,
    )
    assert [collect_rows(result_df) for result_df in results.values()] == [
        [(4,)],
        [(4,)],
    ]

"""Tests that streaming results match batch results across batching, ordering, replays and restarts."""

import random
from datetime import datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from curbline.plans import inputs, streams
from curbline.schema import FEED_SCHEMA
from curbline.sources import dataset
from curbline.streaming import demand, ingest, revisions, trips
from curbline.streaming.sinks import STATE_DEFAULTS
from curbline.streaming.sources import stream_feed, stream_lines
from curbline.warehouse.upserts import UpsertTable
from tests.support import (
    assert_matches_sql,
    assert_rows,
    fail,
    record,
    collect_rows,
    settings,
    write_parquet,
)

FEED_STREAMS = {
    trips.start_latest_trips: streams.LATEST_TRIPS_SQL,
    trips.start_anomaly_alerts: streams.ANOMALY_ALERTS_SQL,
    trips.start_taxi_positions: streams.LAST_POSITIONS_SQL,
    demand.start_area_demand: streams.HOURLY_DEMAND_SQL,
    demand.start_demand_vs_history: streams.DEMAND_VS_HISTORY_SQL,
    revisions.start_fleet_recommendation: streams.LIVE_FLEET_ADVICE_SQL,
    revisions.start_route_congestion: streams.SLIDING_ROUTE_PACE_SQL,
}


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def write_feed_batches(input_dir, *batches):
    for records in batches:
        write_parquet(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet",
            records,
            FEED_SCHEMA,
        )


def delete_last_commit(output_dir):
    """Simulate a crash after a micro-batch writes its output but before the checkpoint commit."""
    for commits_dir in output_dir.rglob("checkpoint/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("start", FEED_STREAMS)
def test_stream_matches_batch_sql_with_out_of_order_records_and_replay(
    spark, tmp_path, awkward_data, start
):
    expected_sql = FEED_STREAMS[start]
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    if start is demand.start_demand_vs_history:
        start = partial(start, history=inputs.history(spark, awkward_data))
    records = pq.read_table(dataset.path(awkward_data, dataset.FEED)).to_pylist()
    random.Random(10).shuffle(records)

    write_feed_batches(input_dir, records[:150], records[150:300])
    start(stream_feed(spark, input_dir, files_per_batch=1), folder=output_dir).wait()
    delete_last_commit(output_dir)
    write_feed_batches(input_dir, [], records[300:])
    result_df = start(
        stream_feed(spark, input_dir, files_per_batch=1), folder=output_dir
    ).wait()

    assert_matches_sql(result_df, expected_sql, awkward_data)


def test_route_windows_update_incrementally_and_handle_retractions(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"

    def run_stream(*records):
        write_feed_batches(input_dir, records)
        windows_df = revisions.start_route_congestion(
            stream_feed(spark, input_dir), output_dir
        ).wait()
        delete_last_commit(output_dir)
        return windows_df.select(
            "total_trips", "avg_duration_per_mile", "congested_trips"
        )

    assert_rows(run_stream(record(10, "a", seconds=800)), [(1, 400.0, 1)] * 4)
    assert run_stream(record(9, "a", miles=0.0)).isEmpty()
    assert_rows(
        run_stream(record(11, "b", seconds=200), record(12, "c")), [(2, 200.0, 0)] * 4
    )
    assert_rows(
        run_stream(record(13, "d", seconds=1600), record(14, "b")), [(3, 400.0, 1)] * 4
    )


def test_restart_recovers_from_failure_between_writes_of_a_batch(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"

    def run_stream():
        recommendations_df = revisions.start_fleet_recommendation(
            stream_feed(spark, input_dir), output_dir
        ).wait()
        return recommendations_df.drop("fleet_recommendation")

    write_feed_batches(
        input_dir, [record(1, "moved", pickup=8), record(2, "stays", pickup=9)]
    )
    assert_rows(run_stream(), [(8, 12, 1), (9, 12, 1)])
    write_feed_batches(input_dir, [record(3, "moved", pickup=9)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "replace", fail)
        run_stream()
    assert collect_rows(run_stream()) == [(9, 12, 2)]


def test_late_and_undated_records_are_quarantined_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    start = datetime(2024, 3, 9, 2, 30)
    lateness_cutoff = start + timedelta(hours=24)
    write_feed_batches(
        input_dir,
        [
            record(1, "just-in-time", lateness_cutoff, start=start),
            record(2, "late", lateness_cutoff + timedelta(microseconds=1), start=start),
            record(3, "undated", lateness_cutoff, start="pending"),
        ],
    )
    demand.start_area_demand(stream_feed(spark, input_dir), output_dir).wait()
    delete_last_commit(output_dir)
    counts_df = demand.start_area_demand(
        stream_feed(spark, input_dir), output_dir
    ).wait()

    assert collect_rows(counts_df) == [(datetime(2024, 3, 9, 2), 8, 1)]
    quarantine_df = spark.read.parquet(str(output_dir / "set_aside" / "table"))
    assert_rows(
        quarantine_df.select("feed_seq", "reason"), [(2, "late"), (3, "undated")]
    )


def test_late_batch_updates_only_affected_state_and_leaves_no_temp_files(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    write_feed_batches(
        input_dir,
        [record(1, "crawl", miles=1e-7), *(record(n, f"t{n}") for n in range(2, 200))],
    )
    revisions.start_route_congestion(stream_feed(spark, input_dir), output_dir).wait()
    write_feed_batches(input_dir, [record(0, "crawl")])
    stream = revisions.start_route_congestion(stream_feed(spark, input_dir), output_dir)

    assert (
        collect_rows(stream.wait().select("total_trips", "avg_duration_per_mile"))
        == [(199, 300.0)] * 4
    )
    state_metrics = stream.queries[0].lastProgress.stateOperators[0]
    assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated) == (199, 1)
    assert {path.name for path in output_dir.iterdir()} == {"checkpoint", "table"}


def test_trip_with_many_records_adds_one_state_entry_per_batch(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    for feed_seqs in (range(300, 600), range(300)):
        records = [record(n, "busy", pickup=n % 7 + 1) for n in feed_seqs]
        write_feed_batches(input_dir, records[0::3], records[1::3], records[2::3])
        recommendations_df = revisions.start_fleet_recommendation(
            stream_feed(spark, input_dir), output_dir
        ).wait()
        assert collect_rows(recommendations_df.drop("fleet_recommendation")) == [
            (599 % 7 + 1, 12, 1)
        ]

    [state_row] = (
        spark.read.format("statestore").load(str(output_dir / "checkpoint")).collect()
    )
    # The state list is serialized as binary, at under 100 bytes per entry.
    assert len(state_row.value[0]) < 250


def test_json_files_are_ingested_exactly_once_across_restarts(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()

    def run_stream():
        loaded_df = ingest.start_json_ingest(
            stream_lines(spark, input_dir), output_dir
        ).wait()
        return loaded_df.select("file_name", "trip_id")

    assert run_stream().isEmpty()
    # The truncated line is synthetic test data.
    (input_dir / "a.json").write_text('{"trip_id":"1"}\n{"trip_id":"1"}\n{"trip_id":\n')
    run_stream()
    delete_last_commit(output_dir)
    (input_dir / "b.json").write_text('{"trip_id":"2"}\n')

    assert_rows(run_stream(), [("a.json", "1"), ("a.json", "1"), ("b.json", "2")])
    quarantine_df = spark.read.parquet(str(output_dir / "table")).filter(
        "outcome <> 'loaded'"
    )
    assert collect_rows(quarantine_df.select("line")) == [('{"trip_id":',)]


def test_running_stream_publishes_each_batch_and_uses_rocksdb_state_store(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    stream = trips.start_latest_trips(
        stream_feed(spark, input_dir), output_dir, "50 milliseconds"
    )
    try:
        for feed_seq, fare in ((1, 5.0), (2, 7.0)):
            write_parquet(
                tmp_path / "next.parquet", [record(feed_seq, fare=fare)], FEED_SCHEMA
            )
            (tmp_path / "next.parquet").rename(input_dir / f"{feed_seq}.parquet")
            stream.queries[0].processAllAvailable()
            assert collect_rows(stream.read().select("fare", "record_count")) == [
                (fare, feed_seq)
            ]
        state_metrics = stream.queries[0].lastProgress.stateOperators[0]
        assert any(name.startswith("rocksdb") for name in state_metrics.customMetrics)
    finally:
        stream.stop()
    assert [spark.conf.get(key, None) for key in STATE_DEFAULTS] == [None, None]

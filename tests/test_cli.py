"""Tests for the CLI commands, run in-process against real directories."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from curbline.cli import COMMANDS, main
from curbline.plans import discover_queries
from curbline.warehouse.store import open_warehouse
from tests.support import (
    assert_rows,
    record,
    collect_rows,
    make_trip,
    write_dataset,
    write_export,
)

TRIPS = [
    make_trip("a"),
    make_trip("b"),
    make_trip("c", datetime(2024, 3, 1), pickup=None),
]


@pytest.fixture
def run(spark, tmp_path):
    """Write sample trips in each format and return a CLI runner that expands ``@`` to their dir."""
    write_export(
        tmp_path / "exports" / "trips.csv", [*TRIPS, make_trip("d", fare="free")]
    )
    (tmp_path / "records.json").write_text(json.dumps(make_trip()))
    write_dataset(
        tmp_path, taxi_trips=TRIPS[:2], trip_feed=[record(1, "b"), record(2, "z")]
    )
    return lambda line: main([arg.replace("@", f"{tmp_path}/") for arg in line.split()])


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        main([command.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_docs_list_every_query_with_its_summary():
    doc_lines = (
        (Path(__file__).parents[1] / "docs" / "queries.md").read_text().splitlines()
    )
    expected = [
        f"| `{name}` | {query.__doc__} |" for name, query in discover_queries().items()
    ]
    assert [line for line in doc_lines if line.startswith("| `")] == expected


def test_query_prints_or_writes_results(run, stored, capsys):
    run("query trips_by_hour @")
    assert "trip_hour" in capsys.readouterr().out
    run("query trip_count @ --output @out")
    assert collect_rows(stored("out/trip_count")) == [(2,)]


def test_study_builds_fleet_recommendations_from_exports(run, stored, caplog):
    run("study @exports @warehouse @results")
    expected = [(8, 12, 2, "Increase fleet"), (0, 0, 1, "Decrease fleet")]
    assert_rows(stored("results/fleet_recommendation"), expected)
    assert "trip_count: {'trip_count': 3}" in caplog.text


def test_loads_warehouse_by_month_and_reloads_one_partition(spark, run, tmp_path):
    with pytest.raises(SystemExit, match="no loaded warehouse"):
        run("publish @warehouse @results")
    run("load @exports @warehouse --by-month")
    assert open_warehouse(spark, tmp_path / "warehouse").trips.count() == 3
    run("reload-month @taxi_trips.parquet @warehouse 2024-03")
    assert open_warehouse(spark, tmp_path / "warehouse").trips.count() == 2


@pytest.mark.parametrize(
    ("line", "folder", "rows"),
    [
        ("ingest-csv @exports @out", "out/lines", 4),
        ("ingest-json @records.json @out", "out/lines", 1),
        ("ingest-api-log @no-log-yet @out", "out/trips", 0),
        ("check-csv @exports @out", "out/quarantine", 1),
        ("merge @taxi_trips.parquet @trip_feed.parquet @out", "out/trips", 3),
        (
            "apply-feed @trip_feed.parquet @out --history @taxi_trips.parquet",
            "out/company_dim",
            1,
        ),
        ("versions @taxi_trips.parquet @trip_feed.parquet @out", "out/versions", 3),
        ("load-api @no-log-yet @out", "out/ingest/missing_pages", 0),
        (
            "refresh @trip_feed.parquet @w @o --history @taxi_trips.parquet",
            "o/advice_changes",
            1,
        ),
        ("backtest demand @taxi_trips.parquet 2024-02-01 @out", "out/predictions", 336),
        ("stream json-ingest @records.json @out", "out/table", 1),
        (
            "stream demand-vs-history @trip_feed.parquet @out --history @taxi_trips.parquet",
            "out/table/*",
            1,
        ),
    ],
)
def test_jobs_write_expected_row_counts(run, stored, line, folder, rows):
    run(line)
    assert stored(folder).count() == rows

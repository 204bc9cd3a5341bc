"""Test the readers and ingest jobs against files on disk. All malformed lines are synthetic."""

import csv
import gzip
import json
import logging
import random

import pytest

from curbline import jobs
from curbline.schema import API_LOG_SCHEMA, START_TIME, TRIP_COLUMNS, TRIP_SCHEMA
from curbline.sources import api_log, csv_exports
from curbline.sources.csv_checks import find_malformed_lines
from curbline.sources.csv_exports import read_trips_csv
from curbline.sources.json_records import read_trips_json
from curbline.sources.text_files import read_numbered_lines, restore_csv_files
from tests.support import (
    assert_rows,
    csv_line,
    create_df,
    get_physical_plan,
    collect_rows,
    settings,
    make_trip,
    write_export,
)

SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "2048"}
HEADER = csv_line(TRIP_COLUMNS)


def to_tuples(trips):
    return [tuple(row.values()) for row in trips]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_round_trip_preserves_special_characters_across_splits(
    spark, tmp_path, quoting
):
    rng = random.Random(2)
    names = ["".join(rng.choices('a #,"\\\t\0é', k=1 + n % 6)) for n in range(300)]
    trips = [
        make_trip(name, company=name, dropoff_centroid_location=name) for name in names
    ]
    write_export(tmp_path / "trips.csv", trips, quoting)
    with settings(spark, SMALL_SPLITS_CONF):
        loaded_df = read_trips_csv(spark, tmp_path / "trips.csv")
        assert loaded_df.schema == TRIP_SCHEMA
        assert_rows(loaded_df, to_tuples(trips))


def test_csv_types_can_be_inferred(spark, tmp_path):
    write_export(tmp_path / "trips.csv", [make_trip()])
    inferred_df = read_trips_csv(spark, tmp_path, infer=True)
    assert inferred_df.columns == list(TRIP_COLUMNS)
    assert collect_rows(inferred_df.select("trip_seconds", "fare")) == [(600, 10.0)]


def test_csv_ingest_quarantines_malformed_input_and_is_idempotent(
    spark, tmp_path, caplog
):
    valid = csv_line(make_trip("good").values())
    corrupt = csv_line(make_trip("bad", fare="$5").values())
    exports_dir = tmp_path / "exports"
    output_dir = str(tmp_path / "output")
    exports_dir.mkdir()
    oversized_line = "," * 30_000
    lines = [HEADER, valid, "cut,off", "", oversized_line, " \t", " \t", corrupt]
    (exports_dir / "a +5%.csv").write_text("\r\n".join(lines))
    (exports_dir / "packed.csv.gz").write_bytes(
        gzip.compress(f"﻿{HEADER}\n{valid}\n".encode())
    )
    (exports_dir / "wide.csv").write_text(f"{HEADER},extra\n{valid}\n")

    with caplog.at_level(logging.INFO, "curbline"):
        jobs.ingest_csv(spark, exports_dir, output_dir)
        (tmp_path / "output" / "lines" / "_SUCCESS").unlink()
        result = jobs.ingest_csv(spark, exports_dir, output_dir)

    assert_rows(
        result.trips.select("file_name", "trip_id", "fare", "corrupt"),
        [
            ("a +5%.csv", "good", 10.0, False),
            ("a +5%.csv", "bad", None, True),
            ("packed.csv.gz", "good", 10.0, False),
        ],
    )
    assert_rows(
        result.set_aside.select("file_name", "outcome", "line"),
        [
            ("a +5%.csv", "line_width", "cut,off"),
            ("a +5%.csv", "line_width", oversized_line),
            *[("a +5%.csv", "line_width", " \t")] * 2,
            ("wide.csv", "file_width", f"{HEADER},extra"),
            ("wide.csv", "file_width", valid),
        ],
    )
    rejected_files = spark.read.parquet(f"{output_dir}/files").filter("NOT accepted")
    assert collect_rows(rejected_files.select("file_name", "header_width")) == [
        ("wide.csv", 24)
    ]
    assert "'loaded': 3, 'set_aside': 6, 'loaded_but_corrupt': 1" in caplog.text


def test_header_detection_does_not_sort_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_exports, "checkpoint", lambda df: df)
    write_export(tmp_path / "trips.csv", [make_trip()])
    assert "Sort" not in get_physical_plan(
        csv_exports.inspect_exports(spark, tmp_path).files
    )


def test_csv_reader_and_validator_agree_on_lines_truncated_at_any_position(
    spark, tmp_path
):
    values = make_trip(
        company='"A", B', dropoff_centroid_location="POINT (1, 2)"
    ).values()
    full_lines = [csv_line(values), csv_line(values, csv.QUOTE_ALL)]
    full_lines.append(
        csv_line(make_trip(company="_").values()).replace("_", 'un"quoted ""name"')
    )
    lines = [line[:length] for line in full_lines for length in range(1, len(line) + 1)]
    (tmp_path / "cut.csv").write_text("\n".join([HEADER, *lines]))
    fields = {line: next(csv.reader([line])) for line in lines}
    # A trailing opening quote is undefined in CSV. Python drops the quote; Spark keeps it.
    for line in lines:
        if line.endswith(',"'):
            fields[line][-1] = '"'

    loaded_df = read_trips_csv(spark, tmp_path).select(
        "company", "dropoff_centroid_location"
    )
    malformed_df = find_malformed_lines(read_numbered_lines(spark, tmp_path)).select(
        "line"
    )

    valid_rows = [fields[line] for line in lines if len(fields[line]) == 23]
    assert_rows(loaded_df, [(row[16], row[22] or None) for row in valid_rows])
    assert_rows(malformed_df, [(line,) for line in lines if len(fields[line]) != 23])


def test_lines_are_numbered_across_splits(spark, tmp_path):
    files = {
        name: [f"{name} {n}" * (n % 9) for n in range(1, 400)] for name in ("a", "b")
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    expected = [
        (f"file:{tmp_path / name}", line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    with settings(spark, SMALL_SPLITS_CONF):
        assert_rows(read_numbered_lines(spark, tmp_path), expected)


def test_large_archived_csv_is_restored_as_part_files_with_headers(spark, tmp_path):
    trips = [make_trip(f"t{n}") for n in range(35)]
    lines = [HEADER, *map(csv_line, to_tuples(trips))]
    rows = [
        {"file_name": "a", "line_no": n, "line": line}
        for n, line in enumerate(lines, start=1)
    ]
    lines_df = create_df(
        spark, reversed(rows), "file_name string, line_no long, line string"
    )
    restore_csv_files(lines_df, str(tmp_path / "out"), lines_per_part=10)

    part_files = list(tmp_path.glob("out/*/*/*.txt"))
    assert [part.read_text().splitlines()[0] for part in part_files] == [HEADER] * 4
    assert_rows(read_trips_csv(spark, tmp_path / "out"), to_tuples(trips))


def test_json_ingest_nulls_invalid_fields_and_quarantines_invalid_lines(
    spark, tmp_path
):
    point = {"coordinates": [-101.5, 39.25], "type": "Point"}
    raw_trip = make_trip(
        fare="n/a", tips="1.5", pickup_centroid_location=point, unknown={"fare": 1}
    )
    expected_trip = make_trip(
        fare=None, tips=1.5, pickup_centroid_location="POINT (-101.5 39.25)"
    )
    invalid_lines = {
        '{"trip_id":"cut': "not_an_object",
        "": "not_an_object",
        '{"a":1}': "no_trip_id",
    }
    json_path = tmp_path / "records.json"
    json_path.write_text("\n".join([json.dumps(raw_trip), *invalid_lines]))

    result = jobs.ingest_json(spark, json_path, tmp_path / "output")

    assert_rows(result.trips, [("records.json", *expected_trip.values())])
    assert (
        dict(collect_rows(result.set_aside.select("line", "outcome"))) == invalid_lines
    )
    assert_rows(read_trips_json(spark, json_path), to_tuples([expected_trip]))
    assert "unknown" in read_trips_json(spark, json_path, infer=True).columns


def test_first_valid_response_per_page_is_selected_before_date_filter(spark):
    in_window, out_of_window = (
        {"trip_id": d, START_TIME: f"2024-{d}T00:00:00"} for d in ("01-05", "02-05")
    )
    bodies = [
        (0, '[{"trip_id":"crafted"}],null]} junk'),
        (0, json.dumps([out_of_window, in_window])),
        (2, json.dumps([out_of_window])),
        (2, json.dumps([in_window])),
    ]
    responses = (
        {
            "response_id": n,
            "pull_id": 1,
            "page_offset": offset,
            "http_status": 200,
            "body": body,
        }
        for n, (offset, body) in enumerate(bodies)
    )
    log_df = create_df(spark, responses, API_LOG_SCHEMA)
    trips = api_log.extract_trips_between(log_df, "2024-01-01", "2024-01-31")
    assert "2024-01-31" not in get_physical_plan(trips).split("Exchange")[0]
    assert collect_rows(trips.select("page_offset", "record_index", "trip_id")) == [
        (0, 1, "01-05")
    ]

"""Test that merging and versioning history and feed shuffle few rows. All trips are synthetic."""

from datetime import datetime, timedelta
from hashlib import sha256

import pytest

from curbline import jobs
from curbline.operators import repeats
from curbline.operators.cleaning import parse_timestamps
from curbline.operators.merge import merge_history_and_feed
from curbline.operators.rows import create_empty_df
from curbline.operators.versions import build_trip_version_history
from curbline.plans import cleaning
from curbline.schema import FEED_SCHEMA
from curbline.sources import dataset
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_df,
    count_spark_jobs,
    record,
    count_shuffled_rows,
    make_trip,
    create_typed_trips_df,
    write_dataset,
)

SINGLE_TRIPS, REVISED_TRIPS = 2000, 300


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write single-record trips plus 1,502 rows of duplicated, redelivered or corrected trips."""
    history = [make_trip(f"old-{n}") for n in range(SINGLE_TRIPS)] + [
        make_trip("copied")
    ] * 2
    history += [
        make_trip(f"revised-{n}") for n in range(REVISED_TRIPS) for _ in range(n % 3)
    ]
    deliveries = [(f"new-{n}", 10.0) for n in range(SINGLE_TRIPS)]
    for step, fare in enumerate([10.0, 12.0, 12.0, None, 10.0, 12.0]):
        deliveries += [
            (f"revised-{n}", fare) for n in range(REVISED_TRIPS) if step < 2 + n % 5
        ]
    feed = [
        record(seq, trip_id, datetime(2024, 1, 2) + timedelta(minutes=seq), fare=fare)
        for seq, (trip_id, fare) in enumerate(deliveries)
    ]
    return write_dataset(
        tmp_path_factory.mktemp("merging"), taxi_trips=history, trip_feed=feed
    )


@pytest.fixture(scope="module")
def sources(spark, data_dir):
    tables = (dataset.HISTORY, dataset.FEED)
    return [parse_timestamps(dataset.read(spark, data_dir, table)) for table in tables]


@pytest.fixture(scope="module")
def odd_sources(spark):
    """Return sources with null ids, duplicates, invalid timestamps and an update that nulls a value."""
    history = [
        make_trip(None),
        make_trip("copied", "soon"),
        make_trip("blanked"),
    ] * 2 + [make_trip("")]
    feed = [record(1, None, fare=3.0), record(2, "blanked", fare=None)] * 2
    return create_typed_trips_df(spark, history), parse_timestamps(
        create_df(spark, feed, FEED_SCHEMA)
    )


def test_version_history_shuffles_only_duplicate_keys(sources, data_dir):
    versions = build_trip_version_history(*sources)
    assert 1502 <= count_shuffled_rows(versions) < 1550
    assert_matches_sql(versions, cleaning.TRIP_VERSIONS_SQL, data_dir)


def test_version_history_handles_mix_of_unique_duplicate_and_skewed_keys(
    sources, data_dir
):
    versions = build_trip_version_history(*sources, section_bits=2)
    assert_matches_sql(versions, cleaning.TRIP_VERSIONS_SQL, data_dir)


def test_version_history_is_correct_with_saturated_filter(
    sources, data_dir, monkeypatch
):
    monkeypatch.setattr(repeats, "MAX_FILTER_BYTES", 64)
    versions = build_trip_version_history(*sources)
    assert count_shuffled_rows(versions) > SINGLE_TRIPS
    assert_matches_sql(versions, cleaning.TRIP_VERSIONS_SQL, data_dir)


def test_version_history_rules_out_skew_without_extra_spark_jobs(spark, sources):
    baseline_jobs = count_spark_jobs(
        spark, lambda: repeats.DuplicateKeys.of(sources, "trip_id")
    )
    assert (
        count_spark_jobs(spark, lambda: build_trip_version_history(*sources))
        == baseline_jobs
        > 0
    )


def test_duplicate_keys_exceed_only_limits_below_max_count(spark, odd_sources):
    duplicate_keys = repeats.DuplicateKeys.of(odd_sources, "trip_id")
    assert duplicate_keys.exceed(3) and not duplicate_keys.exceed(4)
    assert not repeats.DuplicateKeys.of(
        [create_typed_trips_df(spark, [make_trip()])], "trip_id"
    ).exceed(1)


def test_version_history_handles_null_ids_duplicates_and_empty_sources(
    spark, odd_sources
):
    assert_rows(
        build_trip_version_history(*odd_sources).select(
            "trip_id", "version_no", "changed_columns"
        ),
        [
            ("", 1, None),
            ("blanked", 1, None),
            ("blanked", 2, "fare"),
            ("copied", 1, None),
        ],
    )
    assert build_trip_version_history(
        *(create_empty_df(spark, df.schema) for df in odd_sources)
    ).isEmpty()


def test_merge_shuffles_only_duplicate_keys(sources, data_dir):
    merged = merge_history_and_feed(*sources)
    assert REVISED_TRIPS < count_shuffled_rows(merged) < 2 * REVISED_TRIPS
    assert_matches_sql(merged, cleaning.MERGED_TRIPS_SQL, data_dir)


def test_merge_is_correct_with_saturated_filter(sources, data_dir, monkeypatch):
    monkeypatch.setattr(repeats, "MAX_FILTER_BYTES", 64)
    merged = merge_history_and_feed(*sources)
    assert count_shuffled_rows(merged) > SINGLE_TRIPS
    assert_matches_sql(merged, cleaning.MERGED_TRIPS_SQL, data_dir)


def test_merge_sizes_filter_without_extra_spark_jobs(spark, sources):
    baseline_jobs = count_spark_jobs(
        spark, lambda: repeats.DuplicateKeys.of(sources, "trip_id")
    )
    assert (
        count_spark_jobs(spark, lambda: merge_history_and_feed(*sources))
        == baseline_jobs
        > 0
    )


def test_merge_handles_null_ids_duplicates_and_empty_sources(spark, odd_sources):
    assert_rows(
        merge_history_and_feed(*odd_sources).select("trip_id", "fare", "source"),
        [
            (None, 3.0, "feed"),
            ("", 10.0, "history"),
            ("blanked", None, "feed"),
            ("copied", 10.0, "history"),
        ],
    )
    assert merge_history_and_feed(
        *(create_empty_df(spark, df.schema) for df in odd_sources)
    ).isEmpty()


@pytest.mark.parametrize("job", [jobs.write_trip_versions, jobs.write_merged_trips])
def test_high_cardinality_taxi_ids_stay_dictionary_encoded(spark, tmp_path, job):
    taxi_ids = [sha256(str(n).encode()).hexdigest() for n in range(20_000)]
    trip_taxi_ids = [
        taxi_id if n % 10 else taxi_ids[0] for n, taxi_id in enumerate(taxi_ids * 4)
    ]
    trips = (
        make_trip(str(n), taxi_id=taxi_id) for n, taxi_id in enumerate(trip_taxi_ids)
    )
    history = dataset.read(
        spark, write_dataset(tmp_path, taxi_trips=trips), dataset.HISTORY
    )
    output_df = job(history, create_df(spark, [], FEED_SCHEMA), str(tmp_path / "out"))
    assert output_df.count() == len(trip_taxi_ids)
    total_bytes = sum(
        path.stat().st_size for path in (tmp_path / "out").rglob("*.parquet")
    )
    assert total_bytes < 16 * len(trip_taxi_ids)

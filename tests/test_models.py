"""Evaluate models on held-out trips and check that clustering converges to a local optimum."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbline import jobs
from curbline.models import clusters, duration, forecast, kmeans, outliers
from curbline.plans import inputs, learning
from curbline.plans import shared_sql as sql
from curbline.plans.learning import CUTOFF
from curbline.schema import PICKUP_AREA, START_TIME
from tests.support import (
    assert_rows,
    create_df,
    collect_rows,
    run_sql,
    make_trip,
    create_typed_trips_df,
)

IS_TRAINING = f"{START_TIME} < '{CUTOFF}'"
METERED_TRIPS_SQL = f"""{sql.UNIQUE_TRIPS},
metered AS (FROM unique_trips WHERE trip_seconds > 0 AND trip_miles > 0)"""


def scalar(statement, data_dir):
    return collect_rows(run_sql(statement, data_dir))[0][0]


def compute_centroid_distances(points, weights, labels):
    """Return each point's distance to its assigned centroid and to the nearest centroid."""
    masks = [labels == label for label in range(labels.max() + 1)]
    centroids = np.array(
        [np.average(points[mask], axis=0, weights=weights[mask]) for mask in masks]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    return distances[np.arange(len(points)), labels], distances.min(axis=1)


def test_forecast_covers_every_hour_of_every_training_area(spark, any_data):
    statement = f"""
        WITH {sql.UNIQUE_TRIPS},
        areas AS (SELECT DISTINCT {PICKUP_AREA} AS area FROM unique_trips WHERE {IS_TRAINING}),
        hours AS (SELECT area, DATE '{CUTOFF}' + to_hours(unnest(range(336))) AS slot FROM areas)
        SELECT area, slot, count(trip_id) FROM hours
        LEFT JOIN unique_trips ON area = {PICKUP_AREA} AND slot = date_trunc('hour', {START_TIME})
        GROUP BY ALL"""
    rows = collect_rows(learning.demand_forecast(spark, any_data))
    assert_rows([row[:3] for row in rows], run_sql(statement, any_data))
    assert all(0 <= row[3] < math.inf for row in rows)


def test_forecast_beats_hourly_mean_baseline_without_data_leakage(
    spark, sample_data, tmp_path
):
    history = inputs.history(spark, sample_data)
    backtest = jobs.backtest_demand(history, CUTOFF, tmp_path)
    predictions = backtest.predictions.toArrow().to_pandas()
    model_mse, baseline_mse = (
        ((predictions[name] - predictions["actual_trips"]) ** 2).mean()
        for name in ("predicted_trips", "baseline_trips")
    )
    city_rate_sql = f"""
        WITH {sql.UNIQUE_TRIPS}
        SELECT count(*) / 24 / count(DISTINCT {START_TIME}::DATE)
        FROM unique_trips WHERE {IS_TRAINING}"""
    assert predictions["baseline_trips"].sum() / 336 == pytest.approx(
        scalar(city_rate_sql, sample_data)
    )
    assert model_mse <= 0.9 * baseline_mse
    assert_rows(
        backtest.errors,
        [(len(predictions), model_mse, baseline_mse, model_mse / baseline_mse)],
    )

    train_only_forecast = forecast.forecast_demand(history.where(IS_TRAINING), CUTOFF)
    assert_rows(
        train_only_forecast.drop("actual_trips"),
        backtest.predictions.drop("actual_trips"),
    )


def test_forecast_preserves_seasonality_despite_outages_and_outlier_dates(spark):
    days = [datetime(2024, 3, 1, 8) + timedelta(days=n) for n in range(45) if n != 40]
    trips = [make_trip(f"{day} {n}", day) for day in days for n in range(5)]
    trips.append(make_trip("stray", datetime(1970, 1, 1)))
    result = forecast.forecast_demand(
        create_typed_trips_df(spark, trips), CUTOFF, hours=24
    )
    expected = [(hour, 5.0 if hour == 8 else 0.0) for hour in range(24)]
    assert_rows(result.select(F.hour("hour_start"), "predicted_trips"), expected)


def test_duration_model_predicts_positive_value_for_every_holdout_trip(spark, any_data):
    statement = f"WITH {METERED_TRIPS_SQL} SELECT trip_id, trip_seconds FROM metered WHERE NOT {IS_TRAINING}"
    rows = collect_rows(learning.trip_duration_model(spark, any_data))
    assert_rows([row[:2] for row in rows], run_sql(statement, any_data))
    assert all(0 < row[2] < math.inf for row in rows)


def test_duration_model_beats_median_pace_baseline_without_label_leakage(
    spark, sample_data, tmp_path
):
    history = inputs.history(spark, sample_data)
    backtest = jobs.backtest_durations(history, CUTOFF, tmp_path)
    predictions = backtest.predictions.toArrow().to_pandas()
    model_error = (
        (predictions["predicted_seconds"] - predictions["trip_seconds"]).abs().median()
    )
    baseline_error_sql = f"""
        WITH {METERED_TRIPS_SQL}
        SELECT median(abs(trip_seconds - trip_miles * (
            SELECT median(trip_seconds / trip_miles) FROM metered WHERE {IS_TRAINING}
        ))) FROM metered WHERE NOT {IS_TRAINING}"""
    error_ratio = model_error / scalar(baseline_error_sql, sample_data)
    assert error_ratio <= 0.5
    assert backtest.errors.first().error_ratio == pytest.approx(error_ratio, rel=0.01)

    masked_label = F.expr(f"if({IS_TRAINING}, trip_seconds, int(sign(trip_seconds)))")
    masked_history = history.withColumn("trip_seconds", masked_label)
    masked_result = duration.predict_durations(masked_history, CUTOFF)
    columns = ["trip_id", "predicted_seconds"]
    assert dict(collect_rows(masked_result[columns])) == pytest.approx(
        dict(predictions[columns].to_numpy())
    )


@pytest.mark.parametrize("training_trips", [0, 1, 2])
def test_durations_are_positive_and_finite_with_little_or_no_training_data(
    spark, training_trips
):
    trips = [make_trip(f"t{n}", seconds=600 + n) for n in range(training_trips)]
    trips += [
        make_trip(str(m), datetime(2024, 5, 1), miles=m, pickup=None)
        for m in (1e-9, 2.0, 1e307)
    ]
    predictions = duration.predict_durations(
        create_typed_trips_df(spark, trips), CUTOFF
    )
    assert [0 < row[2] < math.inf for row in collect_rows(predictions)] == [True] * 3


def test_duration_model_extrapolates_with_distance_and_uses_every_training_trip(spark):
    typical_trips = [
        make_trip(miles=float(miles), seconds=180 * miles) for miles in range(1, 30)
    ]
    test_df = create_typed_trips_df(
        spark, [make_trip(miles=miles) for miles in (0.01, 0.1, 128.0, 500.0)]
    )
    model = duration.train_duration_model(
        create_typed_trips_df(spark, [*typical_trips, make_trip(seconds=20_000)])
    )
    paces = collect_rows(
        model.predict(test_df).selectExpr("predicted_seconds / trip_miles")
    )
    assert all(1e-6 < abs(pace - 180) < 18 for (pace,) in paces)


def test_anomalies_are_scored_against_route_and_hour_baselines(spark):
    rng = random.Random(8)
    rush_hour = datetime(2024, 1, 2, 17)
    night = datetime(2024, 1, 2, 3)
    trips = [
        make_trip(
            f"{start} {n}",
            start,
            seconds=int(rng.gauss(mean_seconds, mean_seconds / 20)),
        )
        for start, mean_seconds in ((rush_hour, 1800), (night, 300))
        for n in range(100)
    ]
    trips += [
        make_trip("crawl-at-night", night, seconds=1800),
        *[make_trip("overcharged", rush_hour, seconds=1800, fare=900.0)] * 2,
        make_trip(
            "overcharged-on-a-rare-route", None, seconds=None, fare=900.0, pickup=None
        ),
        make_trip("caught-by-the-rules", night, seconds=5000, miles=0.5),
        make_trip("no-time", night, seconds=0, miles=8.0),
        make_trip("no-fare", night, seconds=300, fare=0.0),
    ]
    anomalies = outliers.learned_trip_anomalies(create_typed_trips_df(spark, trips))
    assert collect_rows(
        anomalies.select("anomaly_rank", "trip_id", "odd_measure", "usual_value")
    ) == [
        (1, "no-time", "trip_seconds", pytest.approx(300, rel=0.03)),
        (2, "overcharged", "fare", pytest.approx(10)),
        (2, "overcharged-on-a-rare-route", "fare", pytest.approx(10)),
        (4, "no-fare", "fare", pytest.approx(10)),
        (5, "crawl-at-night", "trip_seconds", pytest.approx(300, rel=0.03)),
    ]
    assert collect_rows(anomalies.where("is_zero").select("trip_id")) == [
        ("no-time",),
        ("no-fare",),
    ]


def test_anomalies_are_ranked_by_descending_score(spark, any_data):
    anomalies = learning.learned_trip_anomalies(spark, any_data)
    rows = collect_rows(anomalies.select("anomaly_rank", "anomaly_score", "trip_id"))
    scores = [score for _, score, _ in rows]
    assert scores == sorted(scores, reverse=True)
    assert [rank for rank, _, _ in rows] == [
        scores.index(score) + 1 for score in scores
    ]
    assert len({trip_id for _, _, trip_id in rows}) == len(rows)


def test_hotspot_clusters_are_compact_and_converged(spark, any_data):
    statement = f"""
        WITH {sql.TRIPS}
        SELECT COLUMNS('^pickup.*itude$'), count(*) FROM trips
        WHERE COLUMNS('^pickup.*itude$') IS NOT NULL GROUP BY ALL"""
    rows = collect_rows(learning.pickup_hotspot_clusters(spark, any_data))
    assert_rows([row[:3] for row in rows], run_sql(statement, any_data))
    if not rows:
        return
    matrix = np.array(rows)
    points = matrix[:, :2]
    trip_counts = matrix[:, 2]
    labels = matrix[:, 3]
    centroids = matrix[:, 4:]
    assert set(labels) == set(range(20))
    assigned_dist, nearest_dist = compute_centroid_distances(
        points, trip_counts, labels.astype(int)
    )
    assert np.linalg.norm(points - centroids, axis=1) == pytest.approx(
        assigned_dist, abs=1e-9
    )
    assert (
        trip_counts[assigned_dist <= nearest_dist + 1e-12].sum()
        >= 0.99 * trip_counts.sum()
    )
    single_cluster_dist, _ = compute_centroid_distances(
        points, trip_counts, np.zeros(len(points), int)
    )
    assert trip_counts @ assigned_dist**2 <= 0.1 * trip_counts @ single_cluster_dist**2


def test_each_point_gets_its_own_cluster_when_k_exceeds_point_count(spark):
    latitudes = [0.0, 0.1, 0.2] * 3
    trips = [
        make_trip(pickup_centroid_latitude=lat, pickup_centroid_longitude=0.7)
        for lat in latitudes
    ]
    rows = collect_rows(
        clusters.pickup_hotspot_clusters(create_typed_trips_df(spark, trips))
    )
    assert sorted(row[3] for row in rows) == [0, 1, 2]
    assert_rows([row[4:] for row in rows], [row[:2] for row in rows], ordered=True)


def test_kmeans_assigns_points_to_nearest_centroid_on_large_input(spark):
    rng = np.random.default_rng(9)
    points = rng.normal(12 * rng.integers(3, size=(12_000, 1)), [1, 1])
    weights = rng.integers(1, 50, size=12_000)
    rows = [{"x": x, "y": y, "w": w} for (x, y), w in zip(points, weights, strict=True)]
    points_df = create_df(spark, rows, "x double, y double, w long")

    model = kmeans.fit_kmeans(points_df, ["x", "y"], "w", k=3)

    labels = np.array(collect_rows(points_df.select(model.cluster_id))).ravel()
    assigned_dist, nearest_dist = compute_centroid_distances(points, weights, labels)
    assert assigned_dist == pytest.approx(nearest_dist)
    assert np.linalg.norm(points - model.centres[labels], axis=1) == pytest.approx(
        assigned_dist
    )


def test_kmeans_reinitializes_empty_clusters(spark, monkeypatch):
    monkeypatch.setattr(
        kmeans, "_starting_centres", lambda *_: np.array([[0.0], [-99], [-98]])
    )
    points_df = create_df(
        spark, ({"x": x, "w": 1} for x in (0, 1, 10, 11, 30)), "x double, w long"
    )
    centroids = kmeans.fit_kmeans(points_df, ["x"], "w", k=3).centres
    assert sorted(centroids.ravel()) == [0.5, 10.5, 30]
    with pytest.raises(RuntimeError, match="did not settle"):
        kmeans.fit_kmeans(points_df, ["x"], "w", k=3, max_steps=1)


def test_areas_are_assigned_to_nearest_demand_profile(spark, any_data):
    statement = f"""
        WITH {sql.TRIPS}
        SELECT {PICKUP_AREA}, list(hour({START_TIME})) FROM trips WHERE {START_TIME} IS NOT NULL GROUP BY 1"""
    start_hours = collect_rows(run_sql(statement, any_data))
    hourly_counts = {
        area: np.bincount(hours, minlength=24) for area, hours in start_hours
    }
    rows = collect_rows(learning.area_demand_profiles(spark, any_data))
    expected = [
        (area, counts.sum(), counts.argmax()) for area, counts in hourly_counts.items()
    ]
    assert_rows([row[:3] for row in rows], expected)
    if not rows:
        return
    profiles = np.array([hourly_counts[area] / total for area, total, _, _ in rows])
    labels = np.array([row[3] for row in rows])
    assert set(labels) == {0, 1, 2}
    assigned_dist, nearest_dist = compute_centroid_distances(
        profiles, np.ones(len(rows)), labels
    )
    assert (assigned_dist <= nearest_dist + 0.001).all()

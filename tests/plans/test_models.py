"""Evaluate models against simple baselines on held-out incidents."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product
from math import isfinite, log, sqrt
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from blotter.functions.clock import start_of_day
from blotter.plans.models.beat_clusters import (
    cluster_beats,
    cluster_beats_by_hour,
    hour_profiles,
)
from blotter.plans.models.classifiers import (
    TRAINING_CUTOFF,
    arrest_probabilities,
    index_probabilities,
    infer_index_offenses,
    predict_arrest,
)
from blotter.plans.models.forecasts import (
    forecast_blocks,
    forecast_district_daily_counts,
    forecast_districts,
    forecast_hot_blocks,
)
from blotter.sources.tables import read_table
from tests.support.compare import rows, run_sql
from tests.support.records import at, codes, make_incidents_df


@pytest.fixture(scope="module")
def archive(sample_dir):
    query = """
        SELECT incidents.*, upper(primary_type) AS offense, occurred_at::DATE AS day,
            coalesce(occurred_at < '2022-01-01', false) AS is_past,
            CASE WHEN offense_codes.iucr IS NOT NULL THEN coalesce(index_code = 'I', false) END AS is_index
        FROM incidents LEFT JOIN offense_codes ON incidents.iucr = offense_codes.iucr
    """
    return {row["id"]: row for row in run_sql(sample_dir, query).to_pylist()}


def get_historical_labels(incidents_by_id, label_col):
    labels_by_offense = defaultdict(list)
    for row in incidents_by_id.values():
        if row["is_past"] and row[label_col] is not None:
            labels_by_offense[row["offense"]].append(row[label_col])
    return labels_by_offense


def test_arrest_model_outperforms_per_offense_rate_baseline(spark, sample_dir, archive):
    train_labels = get_historical_labels(archive, "arrest")
    overall_rate = fmean(label for labels in train_labels.values() for label in labels)

    def predict_baseline(incident_id):
        labels = train_labels[archive[incident_id]["offense"]]
        return (sum(labels) + overall_rate) / (len(labels) + 1)

    def log_loss(arrest, probability):
        return -log(probability if arrest else 1 - probability)

    scores = rows(predict_arrest(spark, sample_dir))

    assert [row[:2] for row in scores] == sorted(
        (row["id"], row["arrest"])
        for row in archive.values()
        if row["day"] and not row["is_past"]
    )
    labeled_rows = [row for row in scores if row[1] is not None]
    assert fmean(log_loss(*row[1:]) for row in labeled_rows) <= fmean(
        log_loss(row[1], predict_baseline(row[0])) for row in labeled_rows
    )


def test_arrest_model_handles_edge_cases_without_label_leakage(spark, odd_dir):
    incidents_df = read_table(spark, odd_dir, "incidents")
    is_train = col("occurred_at") < start_of_day(TRAINING_CUTOFF)
    flipped_df = incidents_df.withColumn(
        "arrest", when(is_train, col("arrest")).otherwise(~col("arrest"))
    )
    scores, flipped_scores = (
        dict(
            rows(arrest_probabilities(df, TRAINING_CUTOFF), "id", "arrest_probability")
        )
        for df in (incidents_df, flipped_df)
    )
    assert all(0 < probability < 1 for probability in scores.values())
    assert scores == pytest.approx(flipped_scores)


def test_index_model_outperforms_per_offense_majority_baseline(
    spark, sample_dir, archive
):
    majority_labels = {
        offense: fmean(labels) > 0.5
        for offense, labels in get_historical_labels(archive, "is_index").items()
    }

    scores = rows(infer_index_offenses(spark, sample_dir))

    assert [row[:2] for row in scores] == sorted(
        (row["id"], row["is_index"])
        for row in archive.values()
        if row["is_index"] is None or not row["is_past"]
    )
    labeled_rows = [row for row in scores if row[1] is not None]
    num_correct = sum(
        (probability > 0.5) == is_index for _, is_index, probability in labeled_rows
    )
    assert num_correct >= sum(
        majority_labels.get(archive[incident_id]["offense"], False) == is_index
        for incident_id, is_index, _ in labeled_rows
    )


def test_index_model_generalizes_to_unseen_descriptions(spark):
    train_rows = [
        {"occurred_at": "2020-01-01", "iucr": code, "description": f"{word} {suffix}"}
        for code, word in (("0110", "ARMED"), ("0220", "PETTY"))
        for suffix in ("AT NIGHT", "BY DAY", "INDOORS")
    ]
    unseen_descriptions = {
        "upper": "ARMED RAID",
        "lower": "armed raid",
        "minor": "PETTY RAID",
        "blank": None,
    }
    unlabeled_rows = [
        {"id": incident_id, "iucr": None, "occurred_at": None, "description": text}
        for incident_id, text in unseen_descriptions.items()
    ]
    scored_df = index_probabilities(
        make_incidents_df(spark, *train_rows, *unlabeled_rows),
        codes(spark),
        TRAINING_CUTOFF,
    )
    scores = dict(rows(scored_df, "id", "index_probability"))
    assert scores["upper"] == scores["lower"] > 0.5 > scores["minor"]
    assert 0 < scores["blank"] < 1


def test_district_forecast_outperforms_four_week_average_baseline(
    spark, sample_dir, archive
):
    counts = Counter((row["district"], row["day"]) for row in archive.values())
    lookback_dates = [
        date(2022, 12, 4) - timedelta(days=days_back) for days_back in range(1, 29)
    ]
    error = baseline_error = 0
    for district, day, actual, forecast in rows(
        forecast_district_daily_counts(spark, sample_dir)
    ):
        assert actual == counts[district, day]
        baseline = fmean(
            counts[district, prior_day]
            for prior_day in lookback_dates
            if prior_day.weekday() == day.weekday()
        )
        error += (forecast - actual) ** 2
        baseline_error += (baseline - actual) ** 2
    assert error < baseline_error


def test_block_forecast_outperforms_previous_quarter_baseline(
    spark, sample_dir, archive
):
    dated_rows = (row for row in archive.values() if row["day"])
    quarterly_counts = Counter(
        (row["block"], (row["day"] - date(2022, 10, 1)).days // 92)
        for row in dated_rows
    )
    error = baseline_error = 0
    for block, previous, actual, forecast in rows(
        forecast_hot_blocks(spark, sample_dir)
    ):
        assert (previous, actual) == (
            quarterly_counts[block, -1],
            quarterly_counts[block, 0],
        )
        error += (sqrt(forecast + 1) - sqrt(actual + 1)) ** 2
        baseline_error += (sqrt(previous + 1) - sqrt(actual + 1)) ** 2
    assert error < baseline_error


@pytest.mark.parametrize(
    ("forecast", "key", "rows_per_key"),
    [(forecast_districts, "district", 28), (forecast_blocks, "block", 1)],
)
def test_forecasts_handle_edge_cases_without_lookahead(
    spark, odd_dir, forecast, key, rows_per_key
):
    cutoff = date(2022, 10, 1)
    incidents_df = read_table(spark, odd_dir, "incidents")
    train_df = incidents_df.filter(col("occurred_at") < start_of_day(cutoff))
    forecasts = rows(forecast(incidents_df, cutoff, 28).drop("actual"))
    assert forecasts == rows(forecast(train_df, cutoff, 28).drop("actual"))
    assert (
        len(forecasts)
        == rows_per_key * train_df.select(key).dropna().distinct().count()
    )
    assert all(isfinite(row[-1]) and row[-1] >= 0 for row in forecasts)


def make_daily_incidents(block, daily_count, day_offsets):
    return [
        {"block": block, "occurred_at": at("2022-10-01") - timedelta(days=days_back)}
        for days_back in day_offsets
        for _ in range(daily_count)
    ]


@pytest.mark.parametrize("days_back", [5, 370])
def test_forecast_is_robust_to_single_day_spike(spark, days_back):
    steady_rows = make_daily_incidents("desk", 1, range(1, 500)) + make_daily_incidents(
        "other", 2, range(1, 500)
    )
    incidents_df = make_incidents_df(
        spark, *steady_rows, *make_daily_incidents("desk", 800, [days_back])
    )
    forecasts = dict(
        rows(forecast_blocks(incidents_df, date(2022, 10, 1), 28), "block", "forecast")
    )
    assert forecasts == pytest.approx({"desk": 28, "other": 56}, rel=0.05)


@pytest.mark.parametrize("first_stray_day", ["2010-01-01", "2020-06-01"])
def test_forecasts_outperform_baselines_when_outlier_dates_outnumber_valid_dates(
    spark, first_stray_day
):
    rng = np.random.default_rng(3)
    times = [
        at("2022-06-15") + timedelta(days=int(day))
        for day in rng.integers(0, 200, 20_000)
    ]
    locations = [str(location) for location in rng.integers(0, 40, len(times))]
    outlier_rows = [
        {"occurred_at": at(first_stray_day) + timedelta(days=day)} for day in range(700)
    ]
    valid_rows = (
        {"occurred_at": time, "block": location, "district": location}
        for time, location in zip(times, locations)
    )
    incidents_df = make_incidents_df(spark, *outlier_rows, *valid_rows)
    counts = Counter(zip(locations, (time.date() for time in times)))

    cutoff = date(2022, 12, 4)
    error = 0
    baseline_error = 0
    for district, day, actual, forecast in rows(
        forecast_districts(incidents_df, cutoff, 28)
    ):
        same_weekday_dates = (
            cutoff + timedelta(days=(day - cutoff).days % 7 - 7 * weeks_back)
            for weeks_back in range(1, 5)
        )
        error += (forecast - actual) ** 2
        baseline_error += (
            fmean(counts[district, prior_day] for prior_day in same_weekday_dates)
            - actual
        ) ** 2
    assert error < baseline_error

    block_forecasts = rows(
        forecast_blocks(incidents_df, date(2022, 10, 1), 92).drop("block")
    )
    previous, actual, forecast = np.sqrt(1 + np.array(block_forecasts)).T
    assert ((forecast - actual) ** 2).sum() < ((previous - actual) ** 2).sum()


def test_forecast_adapts_to_level_shift(spark):
    incidents = make_daily_incidents(
        "old desk", 10, range(41, 300)
    ) + make_daily_incidents("new desk", 10, range(1, 41))
    forecasts = dict(
        rows(
            forecast_blocks(
                make_incidents_df(spark, *incidents), date(2022, 10, 1), 28
            ),
            "block",
            "forecast",
        )
    )
    assert forecasts == pytest.approx({"old desk": 0, "new desk": 280}, abs=5)


@pytest.mark.parametrize("dataset", ["odd_dir", "sample_dir"])
def test_each_beat_is_assigned_to_nearest_centroid(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    incidents_df = read_table(spark, data_dir, "incidents")
    profiles = np.array(
        [profile for _, profile in rows(hour_profiles(incidents_df), "beat", "profile")]
    )

    assignments = rows(cluster_beats_by_hour(spark, data_dir))

    labels = np.array([row[2] for row in assignments])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == labels).all()
    assert [row[3] for row in assignments] == pytest.approx(distances.min(axis=1))
    assert [
        row[2] for row in rows(cluster_beats(incidents_df.repartition(7), 5))
    ] == list(labels)


def test_clustering_matches_brute_force_optimum_on_small_input(spark):
    hours = np.random.default_rng(5).integers(0, 4, size=(7, 6))
    incidents = [
        {"beat": str(beat), "occurred_at": f"2023-01-10 {hour:02}:00"}
        for beat in range(7)
        for hour in hours[beat]
    ]
    profiles = np.array(
        [np.bincount(beat_hours, minlength=4) / 6 for beat_hours in hours]
    )

    def compute_cost(labels):
        clusters = (profiles[np.array(labels) == label] for label in set(labels))
        return sum(
            ((members - members.mean(axis=0)) ** 2).sum() for members in clusters
        )

    actual_cost = sum(
        distance**2
        for (distance,) in rows(
            cluster_beats(make_incidents_df(spark, *incidents), 3), "distance"
        )
    )
    assert actual_cost == pytest.approx(
        min(map(compute_cost, product(range(3), repeat=7)))
    )


def test_rare_outlier_beats_form_singleton_clusters(spark):
    noon_counts = np.random.default_rng(1).integers(40, 44, 2500)
    incidents = [
        {"beat": str(beat)}
        for beat, count in enumerate(noon_counts)
        for _ in range(count)
    ]
    incidents += [
        {"beat": str(beat), "occurred_at": "2023-01-10 13:00"} for beat in range(2500)
    ]
    incidents += [
        {"beat": f"outlier {hour}", "occurred_at": f"2023-01-10 0{hour}:00"}
        for hour in range(4)
    ]
    optimal_cost = 2 * len(noon_counts) * np.var(1 / (noon_counts + 1))
    actual_cost = sum(
        distance**2
        for (distance,) in rows(
            cluster_beats(make_incidents_df(spark, *incidents), 5), "distance"
        )
    )
    assert actual_cost == pytest.approx(optimal_cost)


def test_identical_profiles_share_a_cluster(spark):
    incidents_df = make_incidents_df(
        spark,
        {"beat": "a"},
        {"beat": "b"},
        {"beat": "b"},
        {"beat": "c", "occurred_at": "2023-01-10"},
    )
    (_, cluster_a), (_, cluster_b), (_, cluster_c) = rows(
        cluster_beats(incidents_df, 5), "beat", "cluster_id"
    )
    assert cluster_a == cluster_b
    assert {cluster_a, cluster_c} == {0, 1}

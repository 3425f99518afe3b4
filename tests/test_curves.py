"""Test curve similarity, clustering, waves and growth against brute force and synthetic data."""

from datetime import timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from epitally.plans.models import curves
from epitally.plans.models.reproduction import (
    estimate_reproduction,
    discretize_serial_interval,
)
from epitally.plans.models.waves import detect_waves, find_waves
from epitally.sources.inputs import read_table
from tests.building import parse_utc, make_df, report
from tests.comparing import assert_same_rows, expected_table

START = parse_utc("2024-01-04")


def expected_normalized_curves(data_dir: str) -> pd.DataFrame:
    weekly = expected_table("week_over_week", data_dir).to_pandas()
    cases = weekly.pivot(
        index="country_code", columns="window_start", values="weekly_cases"
    )
    cases = cases.fillna(0).clip(lower=0)
    cases = cases[(cases > 0).sum(axis=1) >= 8]
    return cases.div(np.linalg.norm(cases, axis=1), axis=0)


def make_reports(code, counts, step_days=1):
    return [
        report(code, START + timedelta(days=step_days * step), int(cases))
        for step, cases in enumerate(counts)
    ]


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_similar_curves_match_brute_force_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    vectors = expected_normalized_curves(data_dir)
    similarity_matrix = vectors @ vectors.T
    actual = (
        curves.similar_curves(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("place")
    )
    assert set(actual.country_code) == set(vectors.index)
    for code, neighbors in actual.groupby("country_code"):
        similarities = similarity_matrix[code].drop(code)
        assert list(neighbors.place) == [1, 2, 3, 4, 5]
        assert (
            neighbors.neighbour_code.is_unique
            and neighbors.similarity.is_monotonic_decreasing
        )
        assert list(neighbors.similarity) == pytest.approx(
            list(similarities[neighbors.neighbour_code])
        )
        assert neighbors.similarity.min() >= similarities.nlargest(5).min() - 0.001


def test_similarity_is_scale_invariant(spark, small_data):
    reports = read_table(spark, small_data, "country_reports")
    factor = 1 + F.ascii("country_code")
    scaled = reports.withColumn("new_confirmed", col("new_confirmed") * factor)
    assert_same_rows(
        *[
            curves.find_nearest_neighbors(curves.build_normalized_curves(df))
            for df in (reports, scaled)
        ]
    )


def test_clusters_are_compact_and_curves_are_assigned_to_nearest_centroid(
    spark, medium_data
):
    vectors = expected_normalized_curves(medium_data)
    actual = curves.cluster_curves(spark, medium_data).toArrow().to_pandas()
    assert sorted(actual.country_code) == sorted(vectors.index)
    actual = actual.set_index("country_code").loc[vectors.index]
    centroids = vectors.groupby(actual.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4, 5]

    distances = np.linalg.norm(
        vectors.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(actual.distance) == pytest.approx(
        distances[range(len(actual)), actual.cluster_id]
    )
    assert (distances.argmin(axis=1) == actual.cluster_id).mean() >= 0.95
    assert (actual.distance**2).sum() <= 0.6 * (
        (vectors - vectors.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize(("shapes", "copies"), [(1, 1), (3, 2), (6, 1), (6, 40)])
def test_up_to_k_distinct_curves_get_separate_clusters(spark, shapes, copies):
    peaks = [*range(shapes), *[0] * (copies - 1)]
    rows = [
        row
        for i, peak in enumerate(peaks)
        for row in make_reports(
            f"C{i}", 10 + (np.arange(8) == peak) * 3**peak, step_days=7
        )
    ]
    actual = curves.assign_clusters(
        curves.build_normalized_curves(make_df(spark, "country_reports", rows))
    ).collect()
    assert len(actual) == len(peaks)
    assert len({row.cluster_id for row in actual}) == shapes
    assert max(row.distance for row in actual) < 1e-9


def test_detects_synthetic_waves_despite_noise_seasonality_spikes_and_gaps(spark):
    days = np.arange(200)
    rng = np.random.default_rng(7)

    def gaussian(peak, width, height):
        return height * np.exp(-(((days - peak) / width) ** 2))

    def add_reporting_noise(baseline):
        return rng.poisson(baseline * np.where(days % 7 < 2, 0.5, 1.2))

    two_wave_counts = add_reporting_noise(
        5 + gaussian(50, 15, 400) + gaussian(140, 20, 900)
    )
    # Simulate a ten-day reporting gap as the first wave declines, followed by a catch-up report.
    two_wave_counts[80] = two_wave_counts[70:81].sum()
    rows = [
        row
        for day, row in enumerate(make_reports("TWO", two_wave_counts))
        if not 70 <= day < 80
    ]
    rows += make_reports("FLAT", add_reporting_noise(np.full(200, 300))) + make_reports(
        "NONE", [0] * 50
    )
    rows += make_reports(
        "SPIKY",
        add_reporting_noise(np.where(np.isin(days, [0, 60, 62, 198]), 30_000, 300)),
    )
    rows += make_reports(
        "OPEN", add_reporting_noise(5 + gaussian(220, 30, 800))
    ) + make_reports("ONCE", [9])
    rows += [
        report("FLAT", None, 10**6),
        report(None, START, 10**6),
        report("NULL", START, None),
    ]

    waves = find_waves(make_df(spark, "country_reports", rows + rows[:99])).collect()
    ongoing, first, second = sorted(waves)
    assert (ongoing.country_code, ongoing.fall_seen) == ("OPEN", False)
    for wave, peak, height in ((first, 50, 400), (second, 140, 900)):
        assert (wave.country_code, wave.rise_seen, wave.fall_seen) == (
            "TWO",
            True,
            True,
        )
        assert abs((wave.peak_day - START.date()).days - peak) <= 3
        assert wave.peak_daily_cases == pytest.approx(height, rel=0.1)


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_waves_are_contiguous_and_totals_match_daily_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    daily = expected_table("daily_counts", data_dir).to_pandas()
    waves = sorted(detect_waves(spark, data_dir).collect())
    for wave in waves:
        country_daily = daily[daily.country_code == wave.country_code]
        in_wave = country_daily.report_day.between(wave.start_day, wave.end_day)
        assert wave.start_day <= wave.peak_day <= wave.end_day
        assert wave.total_cases == country_daily.daily_cases[in_wave].sum()
    for previous, current in pairwise(waves):
        if previous.country_code == current.country_code:
            assert current.start_day == previous.end_day + timedelta(days=1)


def test_reproduction_number_matches_closed_form_for_exponential_growth(spark):
    growth_factors = {"UP": 1.05, "LEVEL": 1.0, "DOWN": 0.9}
    rows = make_reports("NONE", [0] * 40) + make_reports("SHORT", [5] * 20)
    for code, factor in growth_factors.items():
        rows += make_reports(code, 1e7 * factor ** np.arange(40))
    actual = estimate_reproduction(make_df(spark, "country_reports", rows)).collect()
    assert len(actual) == 3 * 20
    for row in actual:
        weights = enumerate(discretize_serial_interval(), start=1)
        expected = 1 / sum(
            weight / growth_factors[row.country_code] ** lag for lag, weight in weights
        )
        assert row.reproduction == pytest.approx(expected, rel=1e-4)
        assert row.low < expected < row.high

"""Evaluate forecasts, surge warnings and nowcasts on held-out data."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from epitally.plans.models import forecasts
from epitally.plans.models.nowcast import estimate_final_cases
from epitally.sources.inputs import read_table, table_path
from tests.building import parse_utc, feed_line, make_df, message, report, write_tables
from tests.comparing import (
    assert_same_rows,
    expected_table,
    to_normalized_arrow,
    to_sorted_tuples,
)

KEY = ["country_code", "window_start"]
WEEK = timedelta(days=7)


def held_out_weeks(data_dir):
    """Return the four weeks before the latest, for countries that also reported the prior week."""
    weeks = expected_table("week_over_week", data_dir).to_pandas()
    latest_week = weeks.window_start.max()
    recent_weeks = weeks[
        weeks.window_start.between(latest_week - 4 * WEEK, latest_week - WEEK)
    ]
    return recent_weeks.dropna(subset="previous_cases").set_index(KEY).sort_index()


def by_week(df):
    return to_normalized_arrow(df).to_pandas().set_index(KEY).sort_index()


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def write_reports(reports, data_dir):
    reports.write.parquet(table_path(str(data_dir), "country_reports"))
    return str(data_dir)


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_forecasts_cover_held_out_weeks_and_beat_naive_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    predictions = by_week(forecasts.forecast_weekly_cases(spark, data_dir))
    weeks = held_out_weeks(data_dir)
    assert predictions.actual_cases.to_dict() == weeks.weekly_cases.to_dict()
    assert predictions.previous_cases.to_dict() == weeks.previous_cases.to_dict()
    assert (
        np.isfinite(predictions.predicted_cases) & (predictions.predicted_cases >= 0)
    ).all()
    if data == "medium_data":
        errors = (
            predictions[["predicted_cases", "previous_cases"]]
            .sub(predictions.actual_cases, axis=0)
            .abs()
        )
        assert errors.predicted_cases.sum() < 0.9 * errors.previous_cases.sum()


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_surge_warnings_cover_held_out_weeks_and_meet_auc_threshold(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    predictions = by_week(forecasts.predict_surge(spark, data_dir))
    weeks = held_out_weeks(data_dir).query("previous_cases > 0")
    assert (
        predictions.surged.to_dict()
        == (weeks.weekly_cases > 1.25 * weeks.previous_cases).to_dict()
    )
    assert predictions.surge_probability.between(0, 1).all()
    if data == "medium_data":
        assert (
            area_under_curve(predictions.surge_probability, predictions.surged) >= 0.75
        )


@pytest.mark.parametrize(
    "query", [forecasts.forecast_weekly_cases, forecasts.predict_surge]
)
def test_predictions_have_no_leakage_from_target_week_or_later(
    spark, tmp_path, small_data, query
):
    target_week = held_out_weeks(small_data).reset_index().window_start.min()
    week_start = lit(parse_utc(target_week.isoformat()))
    cases = col("new_confirmed")
    perturbed_reports = read_table(spark, small_data, "country_reports").withColumn(
        "new_confirmed",
        when(col("report_time") >= week_start, 7 * cases + 50).otherwise(cases),
    )
    predictions = [
        query(spark, data_dir)
        .where(col("window_start") == week_start)
        .drop("actual_cases", "surged")
        for data_dir in (small_data, write_reports(perturbed_reports, tmp_path))
    ]
    assert_same_rows(*predictions)


def test_forecast_falls_back_to_last_level_with_insufficient_history(spark, tmp_path):
    rows = [
        report("AA", parse_utc("2024-01-04") + timedelta(days=day), 10)
        for day in range(15)
    ]
    data_dir = write_tables(tmp_path, country_reports=[*rows, report("AA", None, 99)])
    assert [
        row[2:]
        for row in to_sorted_tuples(forecasts.forecast_weekly_cases(spark, data_dir))
    ] == [(70, 70, 70.0)]
    assert [
        row[2:] for row in to_sorted_tuples(forecasts.predict_surge(spark, data_dir))
    ] == [(False, 0.5)]


def test_outlook_for_incomplete_week_meets_accuracy_thresholds(
    spark, tmp_path, medium_data
):
    weeks = held_out_weeks(medium_data)
    cutoff = weeks.reset_index().window_start.max() + timedelta(days=1)
    reports = read_table(spark, medium_data, "country_reports")
    reports_before_cutoff = reports.where(
        col("report_time") < lit(parse_utc(cutoff.isoformat()))
    )
    outlook = by_week(
        forecasts.weekly_outlook(spark, write_reports(reports_before_cutoff, tmp_path))
    )
    predictions = outlook.join(weeks.weekly_cases, how="inner")
    assert len(predictions) > 500

    errors = (
        predictions[["predicted_cases", "previous_cases"]]
        .sub(predictions.weekly_cases, axis=0)
        .abs()
    )
    assert errors.predicted_cases.sum() < 0.9 * errors.previous_cases.sum()
    surge_predictions = predictions.query("previous_cases > 0")
    surged = surge_predictions.weekly_cases > 1.25 * surge_predictions.previous_cases
    assert area_under_curve(surge_predictions.surge_probability, surged) >= 0.75


def test_surge_model_is_fitted_on_small_archive(spark, tiny_data):
    probabilities = [
        row[-1] for row in to_sorted_tuples(forecasts.predict_surge(spark, tiny_data))
    ]
    assert len(set(probabilities)) == len(probabilities) > 20


def test_mistyped_date_does_not_affect_outlook(spark, tiny_data):
    reports = read_table(spark, tiny_data, "country_reports")
    baseline = forecasts.build_forecast(reports).toArrow()
    reports_with_typo = reports.union(
        make_df(spark, "country_reports", [report("XQ", parse_utc("2042-03-01"), 5)])
    )
    assert baseline.num_rows
    assert_same_rows(forecasts.build_forecast(reports_with_typo), baseline)
    week_start = to_normalized_arrow(baseline)["window_start"][0].as_py().date()
    assert_same_rows(
        forecasts.build_forecast(reports_with_typo, as_of=week_start), baseline
    )


def test_nowcast_covers_every_incomplete_week_of_short_feed(spark):
    days = [f"{parse_utc('2024-01-04') + index * WEEK:%F}" for index in range(6)]
    rows = [message(feed_line("AA", day, 10), day) for day in days]
    nowcast = estimate_final_cases(make_df(spark, "feed_messages", rows))
    expected = [(age, 10, 0) for age in range(6)]
    assert (
        to_sorted_tuples(nowcast.select("age_weeks", "estimated_cases", "examples"))
        == expected
    )


def test_nowcast_learns_that_corrections_double_reported_cases(spark):
    days = [parse_utc("2024-01-04") + index * WEEK for index in range(12)]

    def make_message(day, cases, delay):
        return message(
            feed_line("AA", f"{day:%F}", cases), f"{day + timedelta(days=delay):%F}"
        )

    rows = [make_message(day, 10, delay=1) for day in days] + [
        make_message(day, 20, delay=5) for day in days[:-1]
    ]
    rows += [message(None, "2024-01-05"), message("cut,short", "2024-01-05")]
    nowcast = estimate_final_cases(
        make_df(spark, "feed_messages", rows), settling_weeks=2
    )
    assert to_sorted_tuples(
        nowcast.select("age_weeks", "known_cases", "estimated_cases")
    ) == [
        (0, 10, 20.0),
        (1, 20, 20.0),
    ]


def test_week_without_records_is_estimated_from_previous_week(spark):
    mondays = [f"{parse_utc('2024-01-08') + index * WEEK:%F}" for index in range(8)]
    rows = [
        message(feed_line("AA", day, 3**index), day)
        for index, day in enumerate(mondays)
    ]
    friday_message = message(None, arrival="2024-03-01")
    nowcast = estimate_final_cases(
        make_df(spark, "feed_messages", [*rows, friday_message]), settling_weeks=1
    )
    assert to_sorted_tuples(
        nowcast.select("reported_days", "known_cases", "estimated_cases")
    ) == [(0, 0, 3**8)]


def test_nowcast_has_lower_error_than_known_cases(spark, medium_data):
    messages = read_table(spark, medium_data, "feed_messages")
    messages_before_cutoff = messages.where(
        col("broker_time") < lit(parse_utc("2024-07-08"))
    )
    final_counts = (
        expected_table("weekly_cases_as_known", medium_data).to_pandas().set_index(KEY)
    )
    nowcast = by_week(estimate_final_cases(messages_before_cutoff)).join(
        final_counts.cases_final
    )
    nowcast = nowcast.fillna({"cases_final": 0})

    errors = (
        nowcast[["estimated_cases", "known_cases"]]
        .sub(nowcast.cases_final, axis=0)
        .abs()
    )
    assert errors.estimated_cases.sum() < 0.6 * errors.known_cases.sum()
    latest_week = nowcast.query("age_weeks == 0")
    assert (
        0.7
        <= latest_week.cases_final.between(
            latest_week.low_cases, latest_week.high_cases
        ).mean()
        <= 0.9
    )

"""Forecast next week's cases per country from recent growth and the phase of the epidemic wave.

A single model is pooled across all countries. Its features are log ratios, so it is independent of
country size and small countries benefit from the data of large ones. To avoid data leakage, it is
trained on weeks before the test period, and features use only reports from before the target week.
"""

from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log1p,
    median,
    pmod,
    sqrt,
    timestamp_seconds,
    unix_date,
    when,
)

from epitally.functions import utc
from epitally.operators import series
from epitally.sources.inputs import read_table
from epitally.sources.workspace import materialize

TEST_WEEKS = 4
SURGE_FACTOR = 1.25

# An epidemic wave lasts about three months. The features include the weekly growth rates over one
# wave and the current level relative to the last two waves.
_WAVE_WEEKS = 13

# A week counts as in progress once its reporting-country count reaches this fraction of the peak.
_MIN_REPORTING_FRACTION = 0.1

# Clip log ratios to this magnitude so that a data error cannot dominate a fit or a prediction.
_MAX_LOG_RATIO = 1.5

# Base L2 regularization strength. For n examples, 1 / n is added to stabilize small-sample fits.
_RIDGE_REG_PARAM = 1e-3


@dataclass(frozen=True)
class TrainTestSplit:
    """A chronological split of the country-weeks that have data for the previous week."""

    training: DataFrame
    test: DataFrame


def build_weekly_examples(reports: DataFrame) -> DataFrame:
    """Pair each week's ``features`` with the next week's ``actual_cases`` and ``window_start``."""
    return materialize(_with_features(_compute_weekly_rates(reports)), "examples")


def split_train_test(
    examples: DataFrame, test_weeks: int = TEST_WEEKS
) -> TrainTestSplit:
    """Hold out the ``test_weeks`` before the latest reported week, which is usually incomplete."""
    latest_week = (examples.agg(F.max("week")).first()[0] or 0) - 1
    labeled_df = examples.filter(col("actual_cases").isNotNull())
    return TrainTestSplit(
        training=labeled_df.filter(col("week") < latest_week - test_weeks),
        test=labeled_df.filter(
            col("week").between(latest_week - test_weeks, latest_week - 1)
        ),
    )


def _find_current_week(examples: DataFrame) -> int:
    """Return the latest week with labeled examples for enough countries (at least two if possible)."""
    country_counts = examples.groupBy("week").agg(F.count("actual_cases")).collect()
    peak_count = max((count for _, count in country_counts), default=0)
    threshold = max(_MIN_REPORTING_FRACTION * peak_count, min(peak_count, 2))
    return max(
        (week for week, count in country_counts if count >= threshold), default=0
    )


def _compute_weekly_rates(reports: DataFrame) -> DataFrame:
    """Compute case totals and weekly rates per country-week, adjusting rates for reporting gaps."""
    epoch_day = unix_date("report_day")
    weekday = pmod(epoch_day, lit(utc.WEEK_DAYS))
    clipped_cases = greatest("daily_cases", lit(0.0))
    weekly_rate = utc.WEEK_DAYS * clipped_cases / col("days_covered")
    level = utc.WEEK_DAYS * F.sum(clipped_cases) / F.sum("days_covered")
    return (
        series.daily_counts(reports)
        .withColumn(
            "days_covered",
            coalesce(epoch_day - F.lag(epoch_day).over(series.by_day()), lit(1)),
        )
        .groupBy("country_code", floor(epoch_day / utc.WEEK_DAYS).alias("week"))
        .agg(
            F.sum("daily_cases").alias("cases"),
            level.alias("level"),
            median(weekly_rate).alias("median_level"),
            coalesce(avg(when(weekday < 3, weekly_rate)), level).alias("early_level"),
            coalesce(avg(when(weekday > 3, weekly_rate)), level).alias("late_level"),
            (utc.WEEK_DAYS - 1 - F.max(weekday)).alias("days_owed"),
        )
    )


def _with_features(weekly_rates: DataFrame) -> DataFrame:
    country_window = Window.partitionBy("country_code").orderBy("week")

    def value_at_offset(col_name: str, week_offset: int) -> Column:
        return F.max(col_name).over(
            country_window.rangeBetween(week_offset, week_offset)
        )

    lagged_levels = [value_at_offset("level", -lag) for lag in range(_WAVE_WEEKS)]
    log_level = log1p("level")
    two_wave_window = country_window.rangeBetween(1 - 2 * _WAVE_WEEKS, 0)
    features = array(
        *[_log_ratio(later, earlier) for later, earlier in pairwise(lagged_levels)],
        *[
            _clip_log_ratio(log_level - agg(log_level).over(two_wave_window))
            for agg in (F.min, avg, F.max)
        ],
        _log_ratio("early_level", value_at_offset("early_level", -1)),
        _log_ratio("late_level", value_at_offset("late_level", -1)),
        _log_ratio("late_level", "early_level"),
        _log_ratio("median_level", "level"),
        _log_ratio("level", "cases"),
        log1p(col("days_owed") / utc.WEEK_DAYS),
        1 / sqrt(1 + col("level")),
    )
    target_week = col("week") + 1
    return weekly_rates.select(
        "country_code",
        target_week.alias("week"),
        timestamp_seconds(target_week * utc.WEEK_DAYS * utc.SECONDS_PER_DAY).alias(
            "window_start"
        ),
        value_at_offset("cases", 1).alias("actual_cases"),
        col("cases").alias("previous_cases"),
        "level",
        features.alias("features"),
    )


def _clip_log_ratio(log_ratio: Column) -> Column:
    return greatest(lit(-_MAX_LOG_RATIO), least(lit(_MAX_LOG_RATIO), log_ratio))


def _log_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the clipped log ratio of two counts, or 0 if either is null or negative."""
    return _clip_log_ratio(coalesce(log1p(numerator) - log1p(denominator), lit(0.0)))


def _fit_linear_model(
    train_df: DataFrame, family: str, label: Column, weight: Column
) -> Column | None:
    """Fit a generalized linear model and return its linear predictor as a column expression.

    Return None if the training set is empty or all examples have the same label.
    """
    fit_df = train_df.select(
        array_to_vector("features").alias("features"),
        label.cast("double").alias("label"),
        weight.alias("weight"),
    )
    num_examples, labels_vary = fit_df.agg(
        F.count("*"), F.min("label") < F.max("label")
    ).first()
    if not labels_vary:
        return None
    estimator = GeneralizedLinearRegression(
        family=family,
        weightCol="weight",
        regParam=_RIDGE_REG_PARAM + 1 / num_examples,
        tol=1e-2,
    )
    model = estimator.fit(fit_df)
    features = col("features")
    terms = [
        features[index] * float(beta) for index, beta in enumerate(model.coefficients)
    ]
    return sum(terms, start=lit(model.intercept))


def fit_case_model(train_df: DataFrame) -> Column:
    """Return an expression that predicts cases as the current level times a fitted growth factor.

    Fall back to the current level if no model can be fitted.
    """
    weight = sqrt(1 + col("level"))
    log_growth = _fit_linear_model(
        train_df, "gaussian", _log_ratio("actual_cases", "level"), weight
    )
    if log_growth is None:
        return col("level")
    return greatest(expm1(log1p("level") + _clip_log_ratio(log_growth)), lit(0.0))


def surged() -> Column:
    """Return a predicate for examples whose cases rose by more than 25% week over week."""
    return col("actual_cases") > SURGE_FACTOR * col("previous_cases")


def fit_surge_model(train_df: DataFrame) -> Column:
    """Return a surge probability expression for examples with positive ``previous_cases``.

    Fall back to the Laplace-smoothed surge rate unless the training set contains both classes.
    """
    eligible_df = train_df.filter("previous_cases > 0")
    log_odds = _fit_linear_model(eligible_df, "binomial", surged(), lit(1.0))
    if log_odds is None:
        return eligible_df.agg((count_if(surged()) + 1) / (F.count("*") + 2)).scalar()
    return 1 / (1 + exp(-log_odds))


def build_forecast(reports: DataFrame, as_of: date | None = None) -> DataFrame:
    """Forecast cases and surge probability for the week of ``as_of``, training on earlier weeks.

    The default is the latest week with enough reporting countries, so a single mistyped date cannot
    shift the target week.
    """
    examples = build_weekly_examples(reports)
    target_week = (
        (as_of - date(1970, 1, 1)).days // utc.WEEK_DAYS
        if as_of
        else _find_current_week(examples)
    )
    train_df = examples.filter(
        col("actual_cases").isNotNull() & (col("week") < target_week)
    )
    return examples.filter(col("week") == target_week).select(
        "country_code",
        "window_start",
        "previous_cases",
        fit_case_model(train_df).alias("predicted_cases"),
        when(col("previous_cases") > 0, fit_surge_model(train_df)).alias(
            "surge_probability"
        ),
    )


def forecast_weekly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted, actual and previous-week cases for the last four complete weeks."""
    split = split_train_test(
        build_weekly_examples(read_table(spark, data_dir, "country_reports"))
    )
    predicted_cases = fit_case_model(split.training).alias("predicted_cases")
    return split.test.select(
        "country_code",
        "window_start",
        "actual_cases",
        "previous_cases",
        predicted_cases,
    )


def predict_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return surge probabilities and actual outcomes for the last four complete weeks."""
    split = split_train_test(
        build_weekly_examples(read_table(spark, data_dir, "country_reports"))
    )
    return split.test.filter("previous_cases > 0").select(
        "country_code",
        "window_start",
        surged().alias("surged"),
        fit_surge_model(split.training).alias("surge_probability"),
    )


def weekly_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast cases and surge probability for the current week, training on all complete weeks."""
    return build_forecast(read_table(spark, data_dir, "country_reports"))

"""Nowcast the final case counts of weeks whose data is still incomplete.

A weekly total keeps changing for weeks because of unreported days, late-arriving records and source
corrections. The feed is used to reconstruct each settled week as of the exact age that an unsettled
week has now. A country's known cases are then multiplied by a development factor: the subsequent
growth of settled weeks with the same age and number of reported days. If no days have been reported
yet, the factor is applied to the previous week's known cases.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    max_by,
    percentile_approx,
    sequence,
    struct,
    unix_micros,
    when,
)

from epitally.formats import feed_lines
from epitally.functions import utc
from epitally.functions.measures import or_zero, sum_or_zero
from epitally.operators.versions import (
    REPORT_KEY,
    as_reports,
    filter_countries,
    filter_complete_keys,
)
from epitally.sources.inputs import read_table
from epitally.sources.workspace import materialize

_WEEK_KEY = ["country_code", "window_start"]
_WEEK_MICROS = utc.WEEK_DAYS * utc.MICROS_PER_DAY

# The low and high estimates form an empirical 80% prediction interval based on settled weeks.
_RANGE_QUANTILES = [0.1, 0.9]


def estimate_final_cases(messages: DataFrame, settling_weeks: int = 11) -> DataFrame:
    """Return known and estimated final cases for country-weeks less than ``settling_weeks`` old.

    ``examples`` is the number of settled country-weeks used for an estimate. If there are none, such
    as when the feed spans less than ``settling_weeks``, the estimate falls back to the known cases.
    """
    now_micros = messages.agg(or_zero(F.max(unix_micros("broker_time")))).first()[0]
    triangle = materialize(
        _build_development_triangle(messages, now_micros, settling_weeks + 1),
        "development",
    )
    age_weeks = floor((now_micros - unix_micros("window_start")) / _WEEK_MICROS).cast(
        "int"
    )
    weekly_df = _with_previous_week(triangle).withColumn("age_weeks", age_weeks)

    basis = col("basis")
    estimate = coalesce(basis * col("factor"), "known_cases")
    bounds = [basis * col("factor_range")[index] for index in (0, 1)]
    unsettled_df = _with_cases_as_of_age(
        weekly_df.filter(col("age_weeks").between(0, settling_weeks - 1))
    )
    settled_df = weekly_df.filter(col("age_weeks") >= settling_weeks)
    # Small enough to broadcast: at most one factor per age and number of reported days.
    factors = broadcast(_compute_growth_factors(settled_df, settling_weeks))
    return unsettled_df.join(factors, ["age_weeks", "reported_days"], "left").select(
        *_WEEK_KEY,
        "age_weeks",
        "reported_days",
        "known_cases",
        estimate.alias("estimated_cases"),
        least(estimate, *bounds).alias("low_cases"),
        greatest(estimate, *bounds).alias("high_cases"),
        or_zero("examples").alias("examples"),
    )


def _build_development_triangle(
    messages: DataFrame, now_micros: int, num_ages: int
) -> DataFrame:
    """Return each country-week's ``latest_cases`` and its snapshots (``views``) as of each age."""
    week_start = utc.week_start("report_time")
    weekday_bit = expr(f"shiftleft(1, pmod(unix_date(report_day), {utc.WEEK_DAYS}))")
    week_offset_micros = now_micros % _WEEK_MICROS

    def has_arrived_by(age: int) -> Column:
        return col("delay") <= age * _WEEK_MICROS + week_offset_micros

    def snapshot_as_of(age: int) -> Column:
        reported_days = bit_count(
            bit_or(when(has_arrived_by(age), weekday_bit).otherwise(0))
        )
        known_cases = sum_or_zero(f"cases_{age}")
        return struct(
            reported_days.alias("reported_days"), known_cases.alias("known_cases")
        )

    def cases_as_of(age: int) -> Column:
        arrived_report_id = when(has_arrived_by(age), col("report_id"))
        return max_by("new_confirmed", arrived_report_id).alias(f"cases_{age}")

    return (
        filter_complete_keys(
            filter_countries(as_reports(feed_lines.parse(messages), "broker_time"))
        )
        .withColumn("delay", unix_micros("broker_time") - unix_micros(week_start))
        .groupBy(*REPORT_KEY)
        .agg(
            F.min("delay").alias("delay"),
            max_by("new_confirmed", "report_id").alias("cases"),
            *map(cases_as_of, range(num_ages)),
        )
        .withColumn("report_day", utc.day_of("report_time"))
        .groupBy("country_code", week_start.alias("window_start"))
        .agg(
            sum_or_zero("cases").alias("latest_cases"),
            array(*map(snapshot_as_of, range(num_ages))).alias("views"),
        )
    )


def _with_previous_week(weekly_df: DataFrame) -> DataFrame:
    """Add the previous week's known cases by age, plus a row for the first week of each gap."""
    shifted_df = weekly_df.select(
        "country_code",
        utc.plus_days("window_start", utc.WEEK_DAYS).alias("window_start"),
        col("views.known_cases").alias("known_before"),
    )
    return weekly_df.join(shifted_df, _WEEK_KEY, "full").fillna({"latest_cases": 0})


def _with_cases_as_of_age(weekly_df: DataFrame) -> DataFrame:
    """Add reported days, known cases and the development factor's ``basis`` as of ``age_weeks``."""
    snapshot = get("views", col("age_weeks"))
    previous_cases = or_zero(get("known_before", col("age_weeks") + 1))
    return weekly_df.withColumns(
        {
            "reported_days": or_zero(snapshot.reported_days),
            "known_cases": or_zero(snapshot.known_cases),
            "basis": when(snapshot.reported_days > 0, snapshot.known_cases).otherwise(
                previous_cases
            ),
        }
    )


def _compute_growth_factors(settled_df: DataFrame, num_ages: int) -> DataFrame:
    growth_ratio = col("latest_cases") / col("basis")
    return (
        _with_cases_as_of_age(
            settled_df.withColumn(
                "age_weeks", explode(sequence(lit(0), lit(num_ages - 1)))
            )
        )
        .filter("basis > 0 AND latest_cases >= 0")
        .groupBy("age_weeks", "reported_days")
        .agg(
            (F.sum("latest_cases") / F.sum("basis")).alias("factor"),
            percentile_approx(growth_ratio, _RANGE_QUANTILES).alias("factor_range"),
            count("*").alias("examples"),
        )
    )


def nowcast_weekly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the final case counts for each country's unsettled weeks."""
    return estimate_final_cases(read_table(spark, data_dir, "feed_messages"))

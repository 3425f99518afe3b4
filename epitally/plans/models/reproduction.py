"""Estimate the effective reproduction number (Rt): above 1 an epidemic grows, below 1 it declines.

The estimator is that of Cori et al., "A New Framework and Software to Estimate Time-Varying
Reproduction Numbers During Epidemics" (2013). It compares a week's cases with the total
infectiousness: the sum of earlier cases weighted by the serial interval distribution.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lag, lit, sqrt, when

from epitally.functions import utc
from epitally.operators import series
from epitally.operators.versions import filter_countries
from epitally.sources.inputs import read_table

# The paper's weak prior: a gamma distribution with a mean and a standard deviation of 5.
_PRIOR_SHAPE, _PRIOR_RATE = 1.0, 0.2

# The z-score for a two-sided 95% interval.
_Z_95 = 1.96


def discretize_serial_interval(
    mean: float = 4.7, stddev: float = 2.9, max_days: int = 14
) -> list[float]:
    """Return discretized gamma probabilities for serial intervals of 1 to ``max_days`` days."""
    shape = (mean / stddev) ** 2
    scale = stddev**2 / mean
    densities = [
        day ** (shape - 1) * math.exp(-day / scale) for day in range(1, max_days + 1)
    ]
    return [density / sum(densities) for density in densities]


def estimate_reproduction(
    reports: DataFrame, serial_interval: Sequence[float] | None = None
) -> DataFrame:
    """Estimate Rt over the trailing week per country and day, with a 95% credible interval.

    Each estimate requires a week plus a full ``serial_interval`` of history with some cases in it.
    The credible interval accounts for random variation in the counts, but not irregular reporting.
    """
    country_window = series.by_day()
    week_window = country_window.rowsBetween(1 - utc.WEEK_DAYS, 0)
    is_full_week = count("*").over(week_window) == utc.WEEK_DAYS
    weekly_cases = when(
        is_full_week, F.sum(greatest("spread_cases", lit(0))).over(week_window)
    )
    infectiousness = sum(
        weight * lag("weekly_cases", lag_days).over(country_window)
        for lag_days, weight in enumerate(
            serial_interval or discretize_serial_interval(), start=1
        )
    )
    posterior_shape = _PRIOR_SHAPE + col("weekly_cases")
    posterior_mean = posterior_shape / (_PRIOR_RATE + col("infectious"))

    def posterior_quantile(z: float) -> Column:
        """Return a quantile of the gamma posterior using the Wilson-Hilferty approximation."""
        return (
            posterior_mean
            * (1 - 1 / (9 * posterior_shape) + z / (3 * sqrt(posterior_shape))) ** 3
        )

    return (
        series.distribute_over_gaps(series.daily_counts(filter_countries(reports)))
        .withColumn("weekly_cases", weekly_cases)
        .withColumn("infectious", infectiousness)
        .filter("infectious > 0")
        .select(
            "country_code",
            "report_day",
            "weekly_cases",
            posterior_mean.alias("reproduction"),
            posterior_quantile(-_Z_95).alias("low"),
            posterior_quantile(_Z_95).alias("high"),
        )
    )


def reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effective reproduction number for each country and day."""
    return estimate_reproduction(read_table(spark, data_dir, "country_reports"))

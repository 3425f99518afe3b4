"""Estimate the lag in days between cases and deaths for each country."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    covar_pop,
    datediff,
    inline,
    struct,
    var_pop,
)

from epitally.operators import series
from epitally.operators.ranking import top_n_per_group
from epitally.sources.inputs import read_table

# Correlations within this tolerance are treated as tied, to allow for floating-point error.
_CORRELATION_TOLERANCE = 1e-9


def find_best_death_lags(
    reports: DataFrame, max_lag_days: int = 21, min_pairs: int = 30
) -> DataFrame:
    """Find each country's lag with the highest correlation between daily cases and later deaths.

    Ties are broken by the shortest lag. ``deaths_per_case`` is the least-squares slope at that lag.
    A lag requires at least ``min_pairs`` pairs of reported days and nonzero variance in both series.
    """
    case_struct = struct(
        col("report_day").alias("case_day"), col("daily_cases").alias("cases")
    )
    recent_cases = collect_list(case_struct).over(
        series.by_day().rangeBetween(-max_lag_days, 0)
    )
    lag_stats = (
        series.daily_counts(reports)
        .select(
            "country_code", "report_day", "daily_deaths", recent_cases.alias("recent")
        )
        .select("country_code", "report_day", "daily_deaths", inline("recent"))
        .groupBy("country_code", datediff("report_day", "case_day").alias("lag_days"))
        .agg(
            count("*").alias("pair_count"),
            covar_pop("cases", "daily_deaths").alias("covariance"),
            var_pop("cases").alias("case_variance"),
            var_pop("daily_deaths").alias("death_variance"),
        )
        .filter(
            f"pair_count >= {min_pairs} AND case_variance > 0 AND death_variance > 0"
        )
        .selectExpr(
            "country_code",
            "lag_days",
            "pair_count",
            "greatest(-1D, least(1D, covariance / sqrt(case_variance * death_variance)))"
            " AS correlation",
            "covariance / case_variance AS deaths_per_case",
        )
    )
    max_corr = F.max("correlation").over(Window.partitionBy("country_code"))
    best_lags = lag_stats.withColumn("best", max_corr).filter(
        f"correlation >= best - {_CORRELATION_TOLERANCE}"
    )
    return top_n_per_group(best_lags, "country_code", [asc("lag_days")], 1).select(
        *lag_stats.columns
    )


def fit_death_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's case-to-death lag in days and its deaths per case."""
    return find_best_death_lags(read_table(spark, data_dir, "country_reports"))

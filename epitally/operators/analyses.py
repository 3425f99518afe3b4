"""The five analyses of the feed. Each takes parsed records as a batch or streaming DataFrame.

The global and country metrics deduplicate and keep records with a null timestamp. The three
windowed analyses do the opposite: they count every message, including replays and corrections, but
drop null timestamps. Their sums are null on overflow, so one bad count cannot permanently block a
stream.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, desc_nulls_last, greatest, window

from epitally import model
from epitally.functions import measures, utc
from epitally.operators.lookups import with_continent
from epitally.operators.tallies import (
    MERGE_AGGREGATES,
    VALUE_AGGREGATES,
    Aggregates,
    tally,
)

TOP_COUNT = 10

# The columns of ``select_country_metrics`` that the windowed analyses aggregate.
MEASURES = (
    *(f"country_new_{name}" for name in model.MEASURES),
    "death_rate",
    "recovery_rate",
)

Distinct = Callable[[DataFrame], DataFrame]


def with_rates(df: DataFrame, prefix: str = "country_") -> DataFrame:
    """Add ``recovery_rate`` and ``death_rate`` from the total columns starting with ``prefix``."""
    confirmed_col = f"{prefix}total_confirmed"
    return df.withColumns(
        {
            "recovery_rate": measures.outcome_rate(
                f"{prefix}total_recovered", confirmed_col
            ),
            "death_rate": measures.outcome_rate(f"{prefix}total_deaths", confirmed_col),
        }
    )


def select_country_metrics(records: DataFrame) -> DataFrame:
    """Select each record's country code and name, new counts, timestamp and rates."""
    return with_rates(records).select(*model.COUNTRY_METRICS.columns)


def select_report_metrics(reports: DataFrame) -> DataFrame:
    """Project archived reports to the ``select_country_metrics`` schema, plus ``report_id``."""
    column_mapping = {
        f"new_{measure}": f"country_new_{measure}" for measure in model.MEASURES
    }
    return (
        with_rates(reports, prefix="")
        .withColumnsRenamed({**column_mapping, "report_time": "extracted_timestamp"})
        .select("report_id", *model.COUNTRY_METRICS.columns)
    )


def select_global_metrics(records: DataFrame) -> DataFrame:
    """Select each record's global counts and timestamp."""
    return records.select(*model.GLOBAL_METRICS.columns)


def continent_weekly(records: DataFrame, continents: DataFrame) -> DataFrame:
    """Sum new counts and compute unweighted mean rates per continent and week."""
    return aggregate_continent_weeks(
        with_continent(select_country_metrics(records), continents)
    )


def aggregate_continent_weeks(
    metrics: DataFrame, aggs: Aggregates = VALUE_AGGREGATES
) -> DataFrame:
    """Aggregate country metrics, or their partial aggregates, by ``continent`` and week."""
    return aggregate_by_window(
        metrics,
        ["continent"],
        utc.WEEK_DAYS,
        continent_new_cases=aggs.total("country_new_confirmed"),
        continent_new_deaths=aggs.total("country_new_deaths"),
        continent_new_recovered=aggs.total("country_new_recovered"),
        avg_death_rate=aggs.mean("death_rate"),
        avg_recovery_rate=aggs.mean("recovery_rate"),
    )


def aggregate_country_weeks(
    metrics: DataFrame, aggs: Aggregates = VALUE_AGGREGATES
) -> DataFrame:
    """Compute new counts, mean death rate and growth rate per country code, name and week.

    The growth rate is the spread of new cases within the week, not a week-over-week change.
    """
    cases_col = "country_new_confirmed"
    return aggregate_by_window(
        metrics,
        ["country_code", "country_name"],
        utc.WEEK_DAYS,
        weekly_new_cases=aggs.total(cases_col),
        weekly_new_deaths=aggs.total("country_new_deaths"),
        weekly_death_rate=aggs.mean("death_rate"),
        weekly_growth_rate=measures.growth_rate(*aggs.extremes(cases_col)),
    )


def aggregate_country_periods(
    metrics: DataFrame, aggs: Aggregates = VALUE_AGGREGATES
) -> DataFrame:
    """Compute sums and per-record means of country metrics per code, name and 30-day window."""
    return aggregate_by_window(
        metrics,
        ["country_code", "country_name"],
        utc.PERIOD_DAYS,
        total_cases=aggs.total("country_new_confirmed"),
        total_deaths=aggs.total("country_new_deaths"),
        average_death_rate=aggs.mean("death_rate"),
        monthly_avg_cases=aggs.mean("country_new_confirmed"),
        monthly_avg_deaths=aggs.mean("country_new_deaths"),
    )


def compute_partial_aggregates(records: DataFrame) -> DataFrame:
    """Pre-aggregate by country code, name and each intersection of a week and a 30-day window."""
    time_col = "extracted_timestamp"
    start = greatest(
        utc.week_start(time_col), utc.window_start(time_col, utc.PERIOD_DAYS)
    ).alias(time_col)
    timestamped = select_country_metrics(records).dropna(subset=time_col)
    return tally(timestamped, ["country_code", "country_name", start], MEASURES)


def compute_windowed_results(
    partials: DataFrame, continents: DataFrame
) -> dict[model.Result, DataFrame]:
    """Compute all three windowed results from the output of ``compute_partial_aggregates``."""
    return {
        model.CONTINENT_METRICS: aggregate_continent_weeks(
            with_continent(partials, continents), MERGE_AGGREGATES
        ),
        model.WEEKLY_METRICS: aggregate_country_weeks(partials, MERGE_AGGREGATES),
        model.TOP_COUNTRIES_METRICS: top_periods(
            aggregate_country_periods(partials, MERGE_AGGREGATES)
        ),
    }


def top_periods(periods: DataFrame, limit: int = TOP_COUNT) -> DataFrame:
    """Return the overall top ``aggregate_country_periods`` rows by cases; a country can repeat."""
    return periods.orderBy(
        desc_nulls_last("total_cases"),
        asc_nulls_last("country_code"),
        asc("window_start"),
        asc_nulls_last("country_name"),
    ).limit(limit)


def analyse(
    spec: model.Result,
    records: DataFrame,
    continents: DataFrame | None = None,
    deduplicate: Distinct = lambda df: df.distinct(),
) -> DataFrame:
    """Compute one of the five results. Only the continent result requires ``continents``."""
    match spec:
        case model.GLOBAL_METRICS:
            return deduplicate(select_global_metrics(records))
        case model.COUNTRY_METRICS:
            return deduplicate(select_country_metrics(records))
        case model.CONTINENT_METRICS:
            if continents is None:
                raise ValueError(f"{spec.name} needs a continent lookup")
            return continent_weekly(records, continents)
        case model.WEEKLY_METRICS:
            return aggregate_country_weeks(select_country_metrics(records))
        case model.TOP_COUNTRIES_METRICS:
            return top_periods(
                aggregate_country_periods(select_country_metrics(records))
            )
    raise ValueError(f"no analysis produces {spec.name}")


def aggregate_by_window(
    records: DataFrame, keys: list[str], days: int, **aggregates: Column
) -> DataFrame:
    """Aggregate by keys and tumbling window, returned as ``window_start`` and ``window_end``."""
    return (
        records.groupBy(*keys, window("extracted_timestamp", f"{days} days"))
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
        .selectExpr(
            *keys,
            "window.start AS window_start",
            "window.end AS window_end",
            *aggregates,
        )
    )

"""The five batch analyses of the stored feed. Each matches its streaming job's final output."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from epitally import model
from epitally.formats import result_messages
from epitally.operators.analyses import (
    analyse,
    compute_partial_aggregates,
    compute_windowed_results,
)
from epitally.sources.inputs import feed_records, read_table
from epitally.sources.workspace import materialize


def _compute_result(
    spark: SparkSession, data_dir: str, spec: model.Result
) -> DataFrame:
    needs_continents = spec is model.CONTINENT_METRICS
    continents = (
        read_table(spark, data_dir, "continent_map") if needs_continents else None
    )
    return analyse(spec, feed_records(spark, data_dir), continents)


def global_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of global counts and timestamp."""
    return _compute_result(spark, data_dir, model.GLOBAL_METRICS)


def country_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct country records with their recovery and death rates."""
    return _compute_result(spark, data_dir, model.COUNTRY_METRICS)


def continent_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new cases, deaths, recoveries and mean rates per continent and week."""
    return _compute_result(spark, data_dir, model.CONTINENT_METRICS)


def country_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new cases, deaths, mean death rate and growth rate per country and week."""
    return _compute_result(spark, data_dir, model.WEEKLY_METRICS)


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten (country, 30-day window) pairs by new cases."""
    return _compute_result(spark, data_dir, model.TOP_COUNTRIES_METRICS)


def global_json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the global metrics as JSON messages for their topic."""
    message = result_messages.render(model.GLOBAL_METRICS)
    return global_metrics(spark, data_dir).select(message.alias("message"))


def window_json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the three windowed results as JSON messages for their topics."""
    partial_aggs = materialize(
        compute_partial_aggregates(feed_records(spark, data_dir)), "tallies"
    )
    results = compute_windowed_results(
        partial_aggs, read_table(spark, data_dir, "continent_map")
    )
    topic_dfs = [
        df.select(lit(spec.name), result_messages.render(spec)).toDF("topic", "message")
        for spec, df in results.items()
    ]
    return reduce(DataFrame.union, topic_dfs)

"""Track heavy-hitter countries by share of new cases, using fixed-size state."""

from pyspark.sql import DataFrame, SparkSession

from epitally.formats import feed_lines
from epitally.operators.heavy_hitters import update_summary, find_heavy_hitters
from epitally.sources.inputs import stream_table
from epitally.sources.snapshots import SnapshotTable
from epitally.sources.workspace import new_run_folder
from epitally.streaming.jobs import Job, overwrite_sink


class CountryHeavyHitters:
    """Maintains a heavy-hitters ``summary`` of up to ``num_counters`` rows.

    Each estimate undercounts by less than total cases / ``num_counters``.
    """

    def __init__(self, spark: SparkSession, path: str, num_counters: int = 800) -> None:
        self.summary = SnapshotTable(spark, f"{path}/summary")
        self._checkpoint = f"{path}/checkpoint"
        self._counters = num_counters

    def job(self, messages: DataFrame) -> Job:
        """Build a job that adds positive new-case counts from a feed stream to the summary."""
        weights = (
            feed_lines.parse(messages)
            .selectExpr("country_code AS key", "country_new_confirmed AS weight")
            .filter("key IS NOT NULL AND weight > 0")
        )
        self.summary.create(weights.schema)
        sink = overwrite_sink(
            self.summary,
            lambda df: update_summary(self.summary.read(), df, self._counters),
        )
        return Job(weights, sink, self._checkpoint)

    def above(self, min_share: float) -> DataFrame:
        """Return all countries with at least ``min_share`` of the cases.

        May include false positives just below the threshold. Estimates are capped at the maximum
        bigint value.
        """
        heavy_hitters = find_heavy_hitters(
            self.summary.read(), min_share, self._counters
        )
        cases_expr = f"bigint(least(weight, {2**63 - 1})) AS approx_cases"
        return heavy_hitters.selectExpr("key AS country_code", cases_expr)


def approx_heavy_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which countries account for at least 1% of the feed's new cases."""
    heavy_hitters = CountryHeavyHitters(spark, new_run_folder(spark, "heavy-countries"))
    heavy_hitters.job(stream_table(spark, data_dir, "feed_messages")).run()
    return heavy_hitters.above(0.01)

"""Compact the landed country lines into a typed table, removing duplicates caused by resends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from epitally.formats import stored_lines
from epitally.functions import utc
from epitally.model import COUNTRY_METRICS
from epitally.operators.versions import get_last_landed
from epitally.session import run_in_parallel
from epitally.sources.inputs import read_table
from epitally.sources.snapshots import SnapshotTable
from epitally.sources.workspace import new_run_folder

_KEY = ("country_code", "extracted_timestamp")


class CompactCountryTable:
    """Date-partitioned country ``rows``, with null-key lines quarantined in ``set_aside``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        partition_date = utc.day_of("extracted_timestamp")
        self.rows = SnapshotTable(spark, f"{path}/rows", partition_date, gather=True)
        self.set_aside = SnapshotTable(spark, f"{path}/set_aside")

    def rebuild(self, landed_lines: DataFrame) -> None:
        """Keep the last landed line per country code and timestamp, and count the lines per key."""
        parsed_lines = stored_lines.parse_folder(landed_lines, COUNTRY_METRICS)
        value_cols = [
            name for name in COUNTRY_METRICS.stored_columns if name not in _KEY
        ]
        compacted = get_last_landed(
            parsed_lines, _KEY, value_cols, line_count=count("*")
        )
        null_key_lines = parsed_lines.filter(
            "country_code IS NULL OR extracted_timestamp IS NULL"
        )
        run_in_parallel(
            landed_lines.sparkSession,
            lambda: self.rows.replace(compacted),
            lambda: self.set_aside.replace(
                null_key_lines.select(*landed_lines.columns)
            ),
        )


def compact_country_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed country lines to one typed row per country and timestamp."""
    table = CompactCountryTable(spark, new_run_folder(spark, "country-table"))
    table.rebuild(read_table(spark, data_dir, "landed_lines"))
    return table.rows.read()

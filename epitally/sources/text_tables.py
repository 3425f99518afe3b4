"""Text file storage and catalog registration for the five result tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epitally.formats import stored_lines
from epitally.model import RESULTS, Result
from epitally.sources import files


@dataclass(frozen=True)
class TextTables:
    """Text-backed result tables, each named after its result and stored in ``root/<result name>``.

    ``names`` and ``locations`` override these defaults. All folders must be on one file system.
    """

    spark: SparkSession
    root: str
    locations: Mapping[Result, str] = field(default_factory=dict)
    names: Mapping[Result, str] = field(default_factory=dict)

    def deliver(self, lines: DataFrame, delivery: str) -> None:
        """Write rows of ``folder`` and ``line_text`` under ``root``, once per ``delivery`` name.

        For tables with a custom location, the files are then moved alongside the existing files
        there, so that non-recursive readers also see them. A retry moves any remaining files.
        """
        files.write_text_by_folder_once(lines, self.root, delivery)
        for spec, location in self.locations.items():
            output_dir = f"{self.root}/{spec.name}/{delivery}"
            for name in files.list_names(self.spark, output_dir):
                files.move(
                    self.spark, f"{output_dir}/{name}", f"{location}/{delivery}-{name}"
                )

    def add_lines(self, lines: DataFrame, delivery: str) -> None:
        """Write lines as ``deliver`` does, skipping rows whose folder is not a result table."""
        result_lines = lines.filter(col("folder").isin([spec.name for spec in RESULTS]))
        self.deliver(result_lines, delivery)

    def read(self, spec: Result) -> DataFrame:
        """Read a table directly from its files and parse it into typed rows."""
        lines = self.spark.read.text(
            self._folder(spec), lineSep="\n", recursiveFileLookup=True
        )
        return stored_lines.parse(lines.toDF("line_text"), spec).drop("line_text")

    def register(
        self, database: str, specs: Sequence[Result] = RESULTS
    ) -> dict[Result, DataFrame]:
        """Register the tables in ``database`` if needed and return them from the catalog.

        Each result gets an external table ``<name>_lines`` on its folder and a view ``<name>`` with
        typed columns. A single CSV table would not work: Spark's CSV reader skips empty lines,
        converts empty strings to null and rejects padded counts.
        """
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :location",
            {
                "database": database,
                "location": files.make_folder(self.spark, f"{self.root}/_db"),
            },
        )
        return {spec: self._register(database, spec) for spec in specs}

    def take_over(self, database: str) -> None:
        """Set the locations of tables already registered in ``database`` to these folders."""
        for spec in RESULTS:
            lines_table = self._name(database, spec, "_lines")
            if self.spark.catalog.tableExists(lines_table):
                params = {"location": self._folder(spec)}
                self.spark.sql(
                    f"ALTER TABLE {lines_table} SET LOCATION :location", params
                )

    def _name(self, database: str, spec: Result, suffix: str = "") -> str:
        return (
            f"{database}.`{self.names.get(spec, spec.name).replace('`', '``')}{suffix}`"
        )

    def _register(self, database: str, spec: Result) -> DataFrame:
        view_name = self._name(database, spec)
        lines_table = self._name(database, spec, "_lines")
        catalog = self.spark.catalog
        if catalog.tableExists(view_name):
            catalog.refreshTable(
                lines_table if catalog.tableExists(lines_table) else view_name
            )
        else:
            self._create(spec, view_name, lines_table)
        return self.spark.table(view_name)

    def _create(self, spec: Result, view_name: str, lines_table: str) -> None:
        self.spark.sql(
            rf"""
            CREATE EXTERNAL TABLE IF NOT EXISTS {lines_table} (line_text string)
            USING text OPTIONS (lineSep '\n', recursiveFileLookup 'true')
            LOCATION :location
            """,
            {"location": self._folder(spec)},
        )
        self.spark.sql(f"""
            CREATE VIEW IF NOT EXISTS {view_name} AS
            SELECT {", ".join(stored_lines.columns_sql(spec))}
            FROM (SELECT {stored_lines.fields_sql(spec)} FROM {lines_table})
        """)

    def _folder(self, spec: Result) -> str:
        folder = self.locations.get(spec, f"{self.root}/{spec.name}")
        return files.make_folder(self.spark, folder)

"""Tests for the CLI, run stage by stage as an operator would."""

from unittest import mock

import pyarrow.parquet as pq
import pytest

from epitally import catalog, cli, model
from epitally.formats import feed_lines
from epitally.operators.analyses import analyse
from epitally.plans.archive.exports import as_documents, as_feed_lines, export_text
from epitally.plans.maintenance.incremental import IncrementalWeeklyTable
from epitally.plans.reporting.tables import generate_database_name
from epitally.sources.inputs import read_table
from epitally.sources.snapshots import SnapshotTable
from epitally.sources.topics import FolderTopic
from epitally.streaming.corrected_weekly import CorrectedWeeklyTable
from epitally.streaming.live_tables import LatestRecords, StaleCountries
from tests.building import add_file, feed_line, message
from tests.comparing import assert_same_rows, expected_table, to_sorted_tuples


@pytest.fixture
def run(spark, tmp_path, tiny_data, configure):
    """Yield a CLI runner that expands ``{data}`` and ``{out}`` to the input and output paths."""
    configure({"spark.sql.shuffle.partitions": "2"})
    with mock.patch.object(cli, "build_session", return_value=spark):
        yield lambda cmd: cli.main(
            [arg.format(data=tiny_data, out=tmp_path) for arg in cmd.split()]
        )


def test_individual_stages_produce_same_report_as_chain(run, tmp_path):
    polls_arg = "--polls {data}/summary_polls.parquet "
    run("chain " + polls_arg + "--output {out}/chain")
    run(
        "ingest "
        + polls_arg
        + "--feed {out}/feed --unusable {out}/bad --checkpoint {out}/ingest"
    )
    run("analyse --feed {out}/feed --topics {out}/topics --checkpoint {out}/analyse")
    run("land --topics {out}/topics --tables {out}/tables --checkpoint {out}/land")
    run(
        "report --tables {out}/tables --output {out}/daily --database "
        + generate_database_name()
    )
    chained_html, staged_html = [
        page.read_text() for page in tmp_path.glob("*/pages/*.html")
    ]
    assert staged_html.count("new cases</li>") == 3
    assert staged_html == chained_html


def test_chain_rerun_updates_existing_tables(run, spark, tmp_path, tiny_data):
    polls = pq.read_table(f"{tiny_data}/summary_polls.parquet")
    database = generate_database_name()
    (tmp_path / "polls").mkdir()
    for i, batch in enumerate([polls[: len(polls) // 2], polls[len(polls) // 2 :]]):
        pq.write_table(batch, tmp_path / "polls" / f"{i}.parquet")
        run(
            "chain --polls {out}/polls --output {out}/chain --retry-delay 0"
            " --continents {data}/continent_map.parquet --database " + database
        )
    expected = expected_table("polls_to_report", tiny_data).to_pylist()[0]
    for name in ("global", "country", "continent", "weekly"):
        assert (
            spark.table(f"{database}.{name}_metrics").count()
            == expected[f"{name}_rows"]
        )


def test_ingest_and_analyse_read_exported_files(run, spark, tmp_path, tiny_data):
    reports = read_table(spark, tiny_data, "country_reports")
    lines = export_text(as_feed_lines(reports), "feed_line", f"{tmp_path}/lines")
    export_text(as_documents(reports), "document", f"{tmp_path}/documents")
    run(
        "ingest --polls {out}/documents --json lines"
        " --feed {out}/feed --unusable {out}/bad --checkpoint {out}/ingest"
    )
    feed = FolderTopic(spark, f"{tmp_path}/feed").read()
    assert to_sorted_tuples(feed.selectExpr("string(payload)")) == to_sorted_tuples(
        lines.select("feed_line")
    )
    run(
        "analyse --feed {out}/lines --text --only global_metrics --topics {out}"
        " --topic-name global_metrics world --checkpoint {out}/analyse"
    )
    expected = analyse(model.GLOBAL_METRICS, feed_lines.parse(feed))
    assert FolderTopic(spark, f"{tmp_path}/world").read().count() == expected.count()


def test_deliver_appends_only_new_rows_to_existing_table(run, spark, tmp_path):
    database = generate_database_name()
    external_dir = tmp_path / "theirs"
    external_dir.mkdir()
    (external_dir / "old.csv").write_text("PE,Land PE,2.0,7\n")
    spark.sql(f"CREATE DATABASE {database}")
    schema = "code string, name string, rate double, weekly_new_cases bigint"
    spark.sql(
        f"CREATE TABLE {database}.by_week ({schema}) USING csv LOCATION '{external_dir}'"
    )

    def deliver_and_read(*records):
        if records:
            rows = [
                message(feed_line(code, "2020-01-02", cases)) for code, cases in records
            ]
            add_file(tmp_path / "feed", "feed_messages", rows)
        run(
            "deliver --feed {out}/feed --only weekly_metrics --checkpoint {out}/work"
            " --topics {out}/topics --topic-name weekly_metrics trends --tables {out}/tables"
            " --location weekly_metrics {out}/theirs --table-name weekly_metrics by_week"
            " --database " + database
        )
        return to_sorted_tuples(
            spark.table(f"{database}.by_week").select("code", "weekly_new_cases")
        )

    initial_rows = deliver_and_read(("FR", 1), ("FR", 2), ("JP", 5))
    assert initial_rows == deliver_and_read() == [("FR", 3), ("JP", 5), ("PE", 7)]
    assert deliver_and_read(("JP", 1)) == sorted([*initial_rows, ("JP", 6)])
    assert FolderTopic(spark, f"{tmp_path}/topics/trends").read().count() == 3


def test_track_populates_live_tables(run, spark, tmp_path, tiny_data):
    run(
        "track --feed {data}/feed_messages.parquet --output {out}"
        " --continents {data}/continent_map.parquet --registry {data}/country_registry.parquet"
    )
    tables = {
        "stream_latest_per_country": LatestRecords(spark, f"{tmp_path}/latest").table,
        "stream_weekly_upsert": CorrectedWeeklyTable(
            spark, f"{tmp_path}/corrected"
        ).weekly,
        "stream_silent_countries": StaleCountries(spark, f"{tmp_path}/silent").table,
    }
    for name, table in tables.items():
        assert_same_rows(table.read(), expected_table(name, tiny_data))


def test_batch_commands_write_expected_tables(run, spark, tmp_path, tiny_data):
    feed_arg = "--feed {data}/feed_messages.parquet "
    run("backfill " + feed_arg + "--output {out}/results")
    run("refresh " + feed_arg + "--output {out}/weekly")
    run("dedupe " + feed_arg + "--clean-feed {out}/clean --checkpoint {out}/dedupe")
    run("query global_rollup --data {data} --save {out}/saved")
    deduplicated = FolderTopic(spark, f"{tmp_path}/clean").read()
    weekly = SnapshotTable(spark, f"{tmp_path}/results/{model.WEEKLY_METRICS.name}")
    outputs = {
        "country_weekly": weekly.read(),
        "refresh_weekly_incremental": IncrementalWeeklyTable(
            spark, f"{tmp_path}/weekly"
        ).weekly.read(),
        "stream_dedupe_feed": deduplicated.selectExpr("string(payload) AS feed_line"),
        "global_rollup": spark.read.parquet(f"{tmp_path}/saved"),
    }
    for name, df in outputs.items():
        assert_same_rows(df, expected_table(name, tiny_data))


def test_unused_rejects_non_table_directory(run, tmp_path):
    (tmp_path / "data" / "precious").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="no table"):
        run("unused --table {out}")


def test_list_prints_one_line_per_query(run, capsys):
    run("list")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(catalog.all_queries())
    with pytest.raises(SystemExit, match="no query 'unknown'"):
        run("query unknown --data {data}")

"""Tests for the per-batch output, state and dead-letter handling of the streaming jobs."""

import json
import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, collect_list, get_json_object, sort_array

from epitally import model
from epitally.sources.inputs import SCHEMAS, read_table, stream_files, stream_table
from epitally.sources.replay import Replay
from epitally.sources.text_tables import TextTables
from epitally.sources.topics import FolderTopic
from epitally.streaming.analyses import (
    StreamingAnalyses,
    Options,
    Sending,
    run_analyses,
)
from epitally.streaming.closed_windows import ClosedWindows
from epitally.streaming.corrected_weekly import CorrectedWeeklyTable
from epitally.streaming.heavy_countries import CountryHeavyHitters
from epitally.streaming.ingest import INGESTED_SCHEMA, ingest_files_job, ingest_job
from epitally.streaming.jobs import Job, Sink, run_concurrently
from epitally.streaming.landing import landing_job, read_rejected_messages
from epitally.streaming.live_tables import LatestRecords, StaleCountries, SlidingSums
from epitally.streaming.weekly_counts import WeeklyCounts
from tests.building import add_file, parse_utc, feed_line, make_df, message
from tests.comparing import expected_table, to_sorted_tuples

# Five batches of (country code, date, cases). The fourth falls behind the 7-day watermark.
LATE_FEED = [
    [("FR", "2020-01-01", 10), ("JP", "2020-01-02", 20)],
    [("FR", "2020-01-20", 5)],
    [("JP", "2020-01-20", 6)],
    [("FR", "2020-01-03", 100)],
    [("FR", "2020-02-20", 1)],
]


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


def make_replay(spark, base_dir, batches):
    rows = [
        (batch_id, feed_line(*record).encode())
        for batch_id, batch in enumerate(batches)
        for record in batch
    ]
    return Replay(
        make_df(spark, "batch int, payload binary", rows),
        col("batch"),
        f"{base_dir}/feed",
    )


def get_emitted_cases(spark, base_dir, batches, options):
    """Replay the batches and return the sorted case counts emitted, keyed by output batch ID."""
    (result,) = options.results
    replay = make_replay(spark, base_dir, batches)
    analyses = StreamingAnalyses(
        spark, f"{base_dir}/topics", f"{base_dir}/progress", options
    )
    analyses.jobs(replay.topic.stream())[0].play(replay)
    cases_key = result.message_keys[result.columns.index(result.cases_column)]
    cases_col = get_json_object(col("payload").cast("string"), f"$.{cases_key}").cast(
        "int"
    )
    grouped_by_batch = analyses.folder(result).read().groupBy("sending")
    return dict(grouped_by_batch.agg(sort_array(collect_list(cases_col))).collect())


class FeedProducer:
    """Test producer that writes messages to a file-backed feed topic."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    def send(self, *messages):
        """Append the messages and return the topic as a streaming DataFrame."""
        add_file(self.folder, "feed_messages", messages)
        return stream_files(self.spark, str(self.folder), SCHEMAS["feed_messages"])


@pytest.fixture
def feed(spark, tmp_path):
    return FeedProducer(spark, tmp_path / "feed")


def test_complete_mode_emits_full_result_including_late_records(spark, tmp_path):
    options = Options([model.CONTINENT_METRICS], Sending.EVERYTHING)
    assert get_emitted_cases(spark, tmp_path, LATE_FEED, options) == {
        0: [10, 20],
        1: [5, 10, 20],
        2: [5, 6, 10, 20],
        3: [5, 6, 10, 20, 100],
        4: [1, 5, 6, 10, 20, 100],
    }


def test_update_mode_with_watermark_drops_late_records(spark, tmp_path):
    options = Options([model.WEEKLY_METRICS], Sending.CHANGES, drop_late=True)
    assert get_emitted_cases(spark, tmp_path, LATE_FEED, options) == {
        0: [10, 20],
        1: [5],
        2: [6],
        4: [1],
    }


def test_append_mode_emits_windows_after_watermark_passes(spark, tmp_path):
    options = Options([model.WEEKLY_METRICS], Sending.FINAL, drop_late=True)
    assert get_emitted_cases(spark, tmp_path, LATE_FEED, options) == {
        2: [10, 20],
        5: [5, 6],
    }


@pytest.mark.parametrize(
    ("sending", "drop_late", "second_sending"),
    [
        (Sending.CHANGES, False, [4]),
        (Sending.FINAL, True, [4]),
        (Sending.EVERYTHING, False, [3, 4]),
    ],
)
def test_deduplicates_replayed_records_but_emits_corrections(
    spark, tmp_path, sending, drop_late, second_sending
):
    record = ("FR", "2020-01-01", 3)
    correction = ("FR", "2020-01-01", 4)
    options = Options([model.COUNTRY_METRICS], sending, drop_late)
    emitted = get_emitted_cases(
        spark, tmp_path, [[record, record], [record, correction]], options
    )
    assert emitted == {0: [3], 1: second_sending}


@pytest.mark.parametrize(
    ("sending", "drop_late"), [("FINAL", False), ("EVERYTHING", True)]
)
def test_rejects_incompatible_options(sending, drop_late):
    with pytest.raises(ValueError):
        Options(sending=Sending[sending], drop_late=drop_late)


def test_job_rejects_non_streaming_input(spark, tmp_path):
    with pytest.raises(ValueError, match="needs a stream"):
        WeeklyCounts(spark, str(tmp_path)).job(make_df(spark, "feed_messages", []))


def test_job_failure_stops_concurrent_jobs(spark, tmp_path, feed):
    def fail_on_write(batch_df, batch):
        raise OSError("the topic is gone")

    messages_df = feed.send(message("a line"))
    healthy_job = Job(
        messages_df, Sink(lambda *_: None, lambda _: False), f"{tmp_path}/healthy"
    )
    failing_job = Job(
        messages_df, Sink(fail_on_write, lambda _: False), f"{tmp_path}/failing"
    )
    with pytest.raises(StreamingQueryException, match="the topic is gone"):
        run_concurrently([healthy_job, failing_job], interval="1 second")
    assert not spark.streams.active


def test_starting_job_preserves_session_config(spark, tmp_path, feed):
    original_conf = spark.conf.getAll
    feed.send(message(feed_line("FR", "2020-01-01", 1)))
    options = Options([model.GLOBAL_METRICS])
    run_analyses(
        spark, str(feed.folder), f"{tmp_path}/out", f"{tmp_path}/state", options=options
    )
    assert spark.conf.getAll == original_conf


def test_job_with_trigger_interval_processes_new_messages(spark, tmp_path, feed):
    counts = WeeklyCounts(spark, str(tmp_path))
    query = counts.job(feed.send(message(feed_line("FR", "2020-01-02", 1)))).start(
        "1 second"
    )
    try:
        query.processAllAvailable()
        feed.send(message(feed_line("FR", "2020-01-03", 2)))
        deadline = time.monotonic() + 120
        while (
            counts.table.layers.progress != {query.id: 1}
            and time.monotonic() < deadline
        ):
            query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(
        counts.table.read().select("record_count", "weekly_new_cases")
    ) == [(2, 3)]


def test_resumed_job_reads_only_new_messages_and_evicts_expired_state(
    spark, tmp_path, feed
):
    def run_batch(*days):
        messages_df = feed.send(*[message(feed_line("FR", day, 1)) for day in days])
        query = (
            WeeklyCounts(spark, str(tmp_path), drop_late=True).job(messages_df).start()
        )
        query.awaitTermination()
        input_count = sum(batch.numInputRows for batch in query.recentProgress)
        return input_count, sum(
            batch.stateOperators[0].numRowsRemoved for batch in query.recentProgress
        )

    assert run_batch("2020-01-02", "2020-01-03", "2020-01-09") == (3, 0)
    assert run_batch("2020-03-01") == (1, 2)
    assert WeeklyCounts(spark, str(tmp_path)).table.read().count() == 3


def test_resumed_job_reads_new_files_regardless_of_mtime(spark, tmp_path, feed):
    counts = WeeklyCounts(spark, str(tmp_path))
    counts.job(feed.send(message(feed_line("FR", "2020-01-02", 1)))).run()
    existing_files = set(feed.folder.iterdir())
    messages_df = feed.send(message(feed_line("JP", "2020-01-02", 1)))
    os.utime(*set(feed.folder.iterdir()) - existing_files, (1, 1))
    counts.job(messages_df).run()
    assert to_sorted_tuples(counts.table.read()["country_code", "record_count"]) == [
        ("FR", 1),
        ("JP", 1),
    ]


def test_emits_only_continent_weeks_updated_by_batch(spark, tmp_path):
    emitted = get_emitted_cases(
        spark, tmp_path, LATE_FEED[:4], Options([model.CONTINENT_METRICS])
    )
    assert emitted == {0: [10, 20], 1: [5], 2: [6], 3: [100]}


def test_live_tables_tolerate_int64_overflow(spark, tmp_path, feed):
    lines = [feed_line("FR", "2020-01-02", 2**63 - 1), feed_line("FR", "2020-01-03", 1)]
    messages_df = feed.send(*map(message, lines))
    continents_df = make_df(spark, "continent_map", [])
    heavy_hitters = CountryHeavyHitters(spark, f"{tmp_path}/a")
    sliding_sums = SlidingSums(spark, f"{tmp_path}/b")
    jobs = [
        heavy_hitters.job(messages_df),
        sliding_sums.job(messages_df, continents_df),
        LatestRecords(spark, f"{tmp_path}/c").job(messages_df),
        CorrectedWeeklyTable(spark, f"{tmp_path}/d").job(messages_df),
        ClosedWindows(spark, f"{tmp_path}/e").job(messages_df, continents_df),
    ]
    run_concurrently(jobs)
    assert to_sorted_tuples(heavy_hitters.above(0.01)) == [("FR", 2**63 - 1)]
    assert {row.new_cases for row in sliding_sums.table.read().collect()} == {
        2**63 - 1,
        None,
        1,
    }


def test_text_files_are_processed_once_regardless_of_line_endings(spark, tmp_path):
    def analyse_file(filename, text):
        (tmp_path / "lines").mkdir(exist_ok=True)
        (tmp_path / "lines" / filename).write_bytes(text.encode())
        os.utime(tmp_path / "lines" / filename, (1, 1) if filename == "old" else None)
        paths = (f"{tmp_path}/{subdir}" for subdir in ("lines", "topics", "progress"))
        options = Options(
            [model.WEEKLY_METRICS], topic_names={model.WEEKLY_METRICS: "trends"}
        )
        analyses = run_analyses(spark, *paths, options=options, text_files=True)
        return analyses.final_rows(model.WEEKLY_METRICS).first().weekly_new_cases

    line = feed_line("FR", "2020-01-02", 1)
    assert analyse_file("new.csv", f"{line}\r{line}\r\n{line}\n\n{line}") == 4
    assert analyse_file("old", line) == 5
    assert [path.name for path in (tmp_path / "topics").iterdir()] == ["trends"]


def test_file_ingest_assigns_increasing_ids_and_keys_dead_letters_by_filename(
    spark, tmp_path
):
    feed_topic = FolderTopic(spark, f"{tmp_path}/feed")
    dead_letter_topic = FolderTopic(spark, f"{tmp_path}/bad")
    document = json.dumps({"Countries": [{"CountryCode": "FR"}] * 2}, indent=2)
    (tmp_path / "saved").mkdir()
    for files in [
        {"a.json": document, "cut 1+1.json": document[:-1]},
        {"b.json": document},
    ]:
        for filename, text in files.items():
            (tmp_path / "saved" / filename).write_text(text)
        ingest_files_job(
            spark,
            f"{tmp_path}/saved",
            feed_topic,
            dead_letter_topic,
            f"{tmp_path}/done",
            True,
        ).run()
    batch_by_message_id = dict(
        to_sorted_tuples(feed_topic.read().select("message_id", "sending"))
    )
    assert list(batch_by_message_id.values()) == [0, 0, 1, 1]
    dead_letter_df = dead_letter_topic.read().selectExpr(
        "message_key", "string(payload)"
    )
    assert to_sorted_tuples(dead_letter_df) == [("cut 1+1.json", document[:-1])]


def test_ingest_fails_when_poll_id_overflows_message_id(spark, tmp_path):
    poll = (2**43, 1, parse_utc("2020-01-01"), '{"Countries":[{}]}')
    add_file(tmp_path / "polls", "summary_polls", [poll])
    polls_df = stream_files(spark, f"{tmp_path}/polls", SCHEMAS["summary_polls"])
    topics = [FolderTopic(spark, f"{tmp_path}/{name}") for name in ("feed", "unusable")]
    with pytest.raises(StreamingQueryException, match="do not fit one message id"):
        ingest_job(polls_df, *topics, f"{tmp_path}/progress").run()


def test_closed_window_is_evicted_and_late_records_go_to_side_output(
    spark, tmp_path, feed
):
    continents_df = make_df(spark, "continent_map", [("FR", "Europe")])
    windows = ClosedWindows(spark, str(tmp_path))

    def get_cases_per_output():
        outputs = (windows.open_windows.read(), windows.closed(), windows.late())
        return [sorted(row[-2] for row in df.collect()) for df in outputs]

    on_time_message = message(
        feed_line("FR", "2020-01-02", 1), arrival="2020-01-15 23:59:59"
    )
    windows.job(feed.send(on_time_message), continents_df).run()
    assert get_cases_per_output() == [[1], [], []]

    late_message = message(feed_line("FR", "2020-01-03", 20), arrival="2020-01-16")
    next_week_message = message(
        feed_line("FR", "2020-01-09", 300), arrival="2020-01-16"
    )
    windows.job(feed.send(late_message, next_week_message), continents_df).run()
    assert get_cases_per_output() == [[300], [1], [20]]


def test_correction_upserts_only_the_changed_week(spark, tmp_path, feed):
    def make_message(message_id, country_code, day, cases):
        return message(feed_line(country_code, day, cases), message_id=message_id)

    tables = CorrectedWeeklyTable(spark, str(tmp_path))
    originals = [
        make_message(10, "FR", "2020-01-02", 10),
        make_message(11, "FR", "2020-01-03", 90),
    ]
    tables.job(feed.send(*originals, make_message(12, "JP", "2020-01-02", 5))).run()
    correction = make_message(20, "FR", "2020-01-03", 30)
    duplicate = make_message(21, "JP", "2020-01-02", 5)
    tables.job(
        feed.send(correction, duplicate, make_message(1, "FR", "2020-01-02", 777))
    ).run()

    columns = ("country_code", "weekly_new_cases", "weekly_growth_rate")
    expected_current = [("FR", 40, 200.0), ("JP", 5, 0.0)]
    assert to_sorted_tuples(tables.weekly.read().select(*columns)) == expected_current
    all_versions = to_sorted_tuples(tables.weekly.layers.read().select(*columns))
    assert all_versions == sorted([*expected_current, ("FR", 100, 800.0)])


def test_stale_country_is_cleared_when_it_reports_again(spark, tmp_path, feed):
    registry_df = make_df(
        spark, "country_registry", [("FR", "F"), ("JP", "J"), ("PE", "P")]
    )
    stale_countries = StaleCountries(spark, str(tmp_path))

    def run_batch(*records):
        stale_countries.job(
            feed.send(*[message(feed_line(*record, 1)) for record in records]),
            registry_df,
        ).run()
        return dict(
            stale_countries.table.read().select("country_code", "silent_days").collect()
        )

    assert run_batch(("FR", "2020-01-01"), ("JP", "2020-01-09")) == {
        "FR": 8,
        "PE": None,
    }
    assert run_batch(("FR", "2020-01-16")) == {"PE": None}


def test_invalid_polls_are_dead_lettered_with_response_bodies(
    spark, tmp_path, awkward_data
):
    feed_topic = FolderTopic(spark, f"{tmp_path}/feed")
    dead_letter_topic = FolderTopic(spark, f"{tmp_path}/unusable", INGESTED_SCHEMA)
    polls_df = stream_table(spark, awkward_data, "summary_polls")
    ingest_job(polls_df, feed_topic, dead_letter_topic, f"{tmp_path}/progress").run()

    rows = expected_table("poll_statuses", awkward_data).to_pylist()
    expected = [
        (row["poll_id"], row["response_body"])
        for row in rows
        if row["status"] != "usable"
    ]
    assert to_sorted_tuples(
        dead_letter_topic.read().selectExpr("poll_id", "string(payload)")
    ) == sorted(expected)


def test_every_result_message_is_either_landed_or_rejected(
    spark, tmp_path, awkward_data
):
    messages_df = stream_table(spark, awkward_data, "result_messages")
    topics = {
        result: messages_df.filter(col("topic") == result.name)
        for result in model.RESULTS
    }
    tables = TextTables(spark, f"{tmp_path}/tables")
    landing_job(topics, tables, f"{tmp_path}/progress").run()

    input_rows = read_table(spark, awkward_data, "result_messages").collect()
    rejected_rows = read_rejected_messages(tables).collect()
    assert {row.reason for row in rejected_rows} == {
        "not_a_json_object",
        "unstorable_text",
    }
    payload_by_id = {row.message_id: row.payload for row in input_rows}
    assert all(row.payload == payload_by_id[row.message_id] for row in rejected_rows)
    for result in model.RESULTS:
        processed_count = tables.read(result).count() + sum(
            row.topic == result.name for row in rejected_rows
        )
        assert processed_count == sum(row.topic == result.name for row in input_rows)

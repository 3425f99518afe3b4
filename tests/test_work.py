"""Tests that use Spark's event log to check how often jobs parse and how many rows they shuffle."""

import pyarrow.parquet as pq
import pytest

from epitally import catalog, model
from epitally.sources.inputs import (
    SCHEMAS,
    read_table,
    stream_files,
    stream_table,
    table_path,
)
from epitally.streaming.analyses import StreamingAnalyses, Options
from epitally.streaming.corrected_weekly import CorrectedWeeklyTable
from epitally.streaming.live_tables import SlidingSums
from epitally.streaming.poll_delivery import PollDelivery
from tests.building import add_file, feed_line, message
from tests.events import logged_events, max_shuffle_rows


@pytest.mark.parametrize("name", ["weekly", "deliveries"])
def test_small_batch_shuffles_only_rows_for_affected_keys(
    spark, tmp_path, small_data, name
):
    def run_batch(batch_id, messages):
        (tmp_path / "feed").mkdir(exist_ok=True)
        pq.write_table(messages, tmp_path / "feed" / f"{batch_id}.parquet")
        feed_df = stream_files(spark, f"{tmp_path}/feed", SCHEMAS["feed_messages"])
        if name == "weekly":
            return CorrectedWeeklyTable(spark, f"{tmp_path}/out").job(feed_df).run()
        polls_df = stream_table(spark, small_data, "summary_polls")
        return PollDelivery(spark, f"{tmp_path}/out").job(polls_df, feed_df).run()

    history = pq.read_table(table_path(small_data, "feed_messages")).sort_by(
        "broker_time"
    )
    run_batch(0, history[::2])
    run_batch(1, history[1::2])
    with logged_events(spark, tmp_path) as events:
        run_batch(2, history[:: -len(history) // 10])
    assert 0 < max_shuffle_rows(events) < len(history) / 30


def test_new_hot_key_is_preaggregated_before_large_lookup_join(
    spark, configure, tmp_path, small_data
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    continents_df = read_table(spark, small_data, "continent_map")
    feed_df = stream_files(spark, f"{tmp_path}/feed", SCHEMAS["feed_messages"])
    analyses = StreamingAnalyses(
        spark, f"{tmp_path}/a", f"{tmp_path}/b", Options([model.CONTINENT_METRICS])
    )
    for country_code, message_count in [("FR", 1), ("JP", 5000)]:
        messages = [message(feed_line(country_code, "2020-01-02", 1))] * message_count
        add_file(tmp_path / "feed", "feed_messages", messages)
        with logged_events(spark, tmp_path) as events:
            analyses.run(feed_df, continents_df)
            SlidingSums(spark, f"{tmp_path}/c").job(feed_df, continents_df).run()
        assert 0 < max_shuffle_rows(events) <= continents_df.count()


@pytest.mark.parametrize(
    "name",
    [
        "stream_all_analyses",
        "polls_to_report",
        "window_json_messages",
        "merge_feed_into_archive",
    ],
)
def test_feed_is_parsed_only_once(spark, tmp_path, tiny_data, name):
    with logged_events(spark, tmp_path) as events:
        catalog.all_queries()[name](spark, tiny_data).collect()
    start_events = [
        event for event in events if event["Event"].endswith("SQLExecutionStart")
    ]
    parse_events = [
        event
        for event in start_events
        if "split(cast(payload" in event["physicalPlanDescription"]
    ]
    assert len({event["rootExecutionId"] for event in parse_events}) == 1

"""Test tables, topics and the shared folder: atomic, idempotent writes and owner-only cleanup."""

from contextlib import nullcontext
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, raise_error, when

from epitally.sources import files, workspace
from epitally.sources.snapshots import KeyedTable, SnapshotTable, find_orphaned_paths
from epitally.sources.topics import (
    BatchId,
    FolderTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
)
from epitally.streaming.jobs import Job, Sink
from tests.building import add_file, parse_utc, make_df, message
from tests.comparing import to_sorted_tuples

ROW_SCHEMA = "key string, value bigint"


def with_failing_column(df):
    error = when(col("key") == "b", raise_error("disk full"))
    return df.withColumn("value", error.cast("long"))


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(make_df(spark, ROW_SCHEMA, [("a", 1)]), {"load": 1})
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            with_failing_column(
                make_df(spark, ROW_SCHEMA, [("a", 2), ("b", 2)]).repartition(2)
            ),
            {"load": 2},
        )
    reopened = SnapshotTable(spark, str(tmp_path))
    assert (to_sorted_tuples(reopened.read()), reopened.progress) == (
        [("a", 1)],
        {"load": 1},
    )


def test_replace_partitions_preserves_files_of_other_partitions(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), col("key"), gather=True)
    table.replace(make_df(spark, ROW_SCHEMA, [("a", 1), ("b", 2), (None, 3)]))
    original_files = table.read(["a"]).inputFiles()
    table.replace_partitions(make_df(spark, ROW_SCHEMA, [("b", 4), ("c", 5)]))
    assert to_sorted_tuples(table.read()) == [(None, 3), ("a", 1), ("b", 4), ("c", 5)]
    assert table.read(["a"]).inputFiles() == original_files


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = SnapshotTable(spark, str(tmp_path))
    second_writer = SnapshotTable(spark, str(tmp_path))
    first_writer.replace(make_df(spark, ROW_SCHEMA, [("a", 1)]))
    with pytest.raises(FileExistsError):
        second_writer.replace(make_df(spark, ROW_SCHEMA, [("a", 2)]))
    assert to_sorted_tuples(SnapshotTable(spark, str(tmp_path)).read()) == [("a", 1)]


def test_writer_deletes_only_its_own_expired_snapshots(spark, tmp_path):
    df = make_df(spark, ROW_SCHEMA, [("a", 1)])
    SnapshotTable(spark, str(tmp_path)).replace(df)
    (previous_run_dir,) = (tmp_path / "data").iterdir()
    table = SnapshotTable(spark, str(tmp_path))
    for _ in range(13):
        table.replace(df)
    assert previous_run_dir.exists()
    assert len(list((tmp_path / "data").iterdir())) == 11
    versions = [
        int(path.stem) for path in sorted((tmp_path / "commits").glob("*.json"))
    ]
    assert versions == [1, *range(5, 15)]
    orphaned_paths = [f"{tmp_path}/commits/000000000001.json", str(previous_run_dir)]
    assert find_orphaned_paths(spark, str(tmp_path)) == orphaned_paths


def test_upserts_keep_one_row_per_key_with_bounded_layer_count(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_layers=3)
    for batch_number, key in enumerate(["a", None, "a", "b", None]):
        table.upsert(
            make_df(spark, ROW_SCHEMA, [(key, batch_number)]),
            BatchId("stream", batch_number),
        )
        assert all(len(layers) < 3 for layers in table.layers.folders.values())
    table.upsert(make_df(spark, ROW_SCHEMA, [("a", 99)]), BatchId("stream", 4))
    assert to_sorted_tuples(table.read()) == [(None, 4), ("a", 2), ("b", 3)]


def test_folder_write_is_atomic(spark, tmp_path):
    def fail_mid_write(folder):
        Path(folder).mkdir()
        Path(folder, "half").touch()
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        files.write_once(spark, str(tmp_path), "out", fail_mid_write)
    assert not list(tmp_path.iterdir())


def test_folder_topic_publish_is_idempotent_per_batch(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    assert topic.read().count() == 0
    for batch_number, payload in [(0, b"first"), (0, b"again"), (1, b"second")]:
        messages = make_df(
            spark, "message_key string, payload binary", [("key", payload)]
        )
        topic.publish(messages, BatchId("stream", batch_number))
    assert to_sorted_tuples(topic.read().select("sending", "payload")) == [
        (0, b"first"),
        (1, b"second"),
    ]


def test_open_topic_resolves_uri_to_folder_or_kafka_topic(spark):
    assert open_topic(spark, "hdfs:///feed") == FolderTopic(spark, "hdfs:///feed")
    expected = KafkaTopic(spark, "one:9092,two:9092", "results.weekly")
    assert open_topic(spark, "kafka://one:9092,two:9092/results/weekly") == expected
    ssl_topic = KafkaTopic(
        spark, "one:9092", "weekly", {"kafka.security.protocol": "SSL"}
    )
    assert (
        open_topic(spark, "kafka://one:9092?kafka.security.protocol=SSL", "weekly")
        == ssl_topic
    )
    with pytest.raises(ValueError, match="servers/topic"):
        open_topic(spark, "kafka://one:9092")


def test_kafka_stream_starts_at_earliest_offset_and_tolerates_data_loss():
    session, messages = mock.Mock(), mock.Mock()
    session.sparkContext.defaultParallelism = 10
    topic = KafkaTopic(session, "one:9092", "feed")
    common_options = {"format": "kafka", "kafka.bootstrap.servers": "one:9092"}
    topic.stream(past_losses=True)
    session.readStream.load.assert_called_once_with(
        **common_options,
        subscribe="feed",
        startingOffsets="earliest",
        failOnDataLoss="false",
        minPartitions="10",
        maxOffsetsPerTrigger="40000000",
    )
    topic.publish(messages, BatchId("stream", 0))
    messages.selectExpr().write.save.assert_called_once_with(
        **common_options, mode="append", topic="feed"
    )


def test_kafka_message_ids_are_unique_and_increase_within_partition(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    partition_offsets = [(0, 5), (1, 5), (0, 6)]
    records = make_df(
        spark,
        schema,
        [
            (b"NA", b"line", *pair, parse_utc("2024-01-01"))
            for pair in partition_offsets
        ],
    )
    ids = [row.message_id for row in from_kafka(records).collect()]
    assert len(set(ids)) == 3
    assert ids[0] < ids[2]


@pytest.mark.parametrize("past_losses", [False, True])
def test_missing_file_raises_unless_data_loss_is_allowed(spark, tmp_path, past_losses):
    def delete_file_then_count(batch_df, _):
        (path,) = (tmp_path / "feed").iterdir()
        path.unlink()
        batch_df.count()

    add_file(tmp_path / "feed", "feed_messages", [message("a line")])
    messages = FolderTopic(spark, f"{tmp_path}/feed").stream(past_losses)
    job = Job(
        messages, Sink(delete_file_then_count, lambda _: False), f"{tmp_path}/progress"
    )
    with (
        nullcontext()
        if past_losses
        else pytest.raises(Exception, match="FILE_NOT_EXIST")
    ):
        job.run()


@pytest.mark.parametrize(("pushed", "broadcast"), [(9, 9), (0, 9), (0, 0)])
def test_key_lookup_finds_matching_rows_across_layers(
    spark, tmp_path, monkeypatch, pushed, broadcast
):
    monkeypatch.setattr("epitally.operators.lookups._PUSHED_VALUES", pushed)
    monkeypatch.setattr("epitally.operators.lookups._BROADCAST_KEYS", broadcast)
    table = KeyedTable(spark, str(tmp_path), ["key"], order=["key"])
    for batch_number, keys in enumerate(["abc", "bc"]):
        table.upsert(
            make_df(spark, ROW_SCHEMA, [(key, batch_number) for key in keys]),
            BatchId("s", batch_number),
        )
    keys_df = make_df(spark, ROW_SCHEMA, [(key, 9) for key in "aabx"])
    assert to_sorted_tuples(
        table.read_sharing(table.layers.folders, keys_df, ["key"])
    ) == [("a", 0), ("b", 1)]


def test_intermediate_results_are_written_to_shared_folder(spark):
    df = make_df(spark, ROW_SCHEMA, [("a", 1)])
    shared_folder = files.make_folder(
        spark, workspace.get_shared_folder(spark)
    ).removeprefix("file:")
    assert shared_folder in workspace.materialize(df, "rows").inputFiles()[0]
    with workspace.staged(df) as staged_df:
        path = staged_df.inputFiles()[0]
        assert shared_folder in path
    assert not files.exists(spark, path)


def test_cluster_requires_configured_shared_folder():
    session = mock.Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert workspace.get_shared_folder(session) == "hdfs:///shared"
    session.conf = {}
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session)

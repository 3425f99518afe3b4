"""Test round-trip serialization and malformed input handling for each text format.

The malformed lines and documents are synthetic.
"""

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from epitally import model
from epitally.formats import (
    feed_lines,
    result_messages,
    stored_lines,
    summary_documents,
)
from epitally.operators.analyses import analyse
from epitally.operators.versions import filter_countries, get_current_versions
from epitally.plans.archive.exports import (
    as_documents,
    as_feed_lines,
    country_json_messages,
    export_text,
)
from epitally.plans.feed.results import window_json_messages
from epitally.sources.continents import iso_continents
from epitally.sources.inputs import feed_records, read_table, stream_table
from tests.building import feed_line, make_df, message
from tests.comparing import (
    assert_same_rows,
    expected_table,
    to_normalized_arrow,
    to_sorted_tuples,
)

LINE = feed_line("NA", "2024-03-01", cases=11, deaths=3)
COUNTRY_FIELDS = ["country_code", "extracted_timestamp", "country_name"]
COUNTRY_FIELDS += [f"country_{count}" for count in model.COUNTS]


def parse_feed_line(spark, line):
    return to_normalized_arrow(
        feed_lines.parse(make_df(spark, "feed_messages", [message(line)]))
    ).to_pylist()[0]


def current_reports_as_records(reports):
    df = get_current_versions(
        filter_countries(reports), "country_name", *model.COUNTS
    ).drop("report_id")
    return df.toDF(*COUNTRY_FIELDS)


def test_feed_line_is_parsed_by_position(spark):
    record = parse_feed_line(spark, LINE)
    assert [record[f"global_{count}"] for count in model.COUNTS] == [
        9,
        8,
        7,
        90,
        80,
        70,
    ]
    assert [record[f"country_{count}"] for count in model.COUNTS] == [
        11,
        3,
        1,
        100,
        2,
        50,
    ]
    assert (record["country_code"], record["extracted_timestamp"]) == (
        "NA",
        datetime(2024, 3, 1),
    )


def test_comma_in_quoted_name_shifts_subsequent_fields(spark):
    record = parse_feed_line(spark, LINE.replace("Land NA", '"Land, North"'))
    assert (record["country_name"], record["country_new_deaths"]) == ('"Land', None)
    assert (record["country_new_recovered"], record["extracted_timestamp"]) == (3, None)


def test_lines_with_embedded_commas_are_recovered_only_if_slug_matches_name(spark):
    slug_by_name = {
        "One, Two": "one,-two",
        ",Ö,": ",ö,",
        "One, Three": "one,-two",
        "A,B": "ab",
        "C": "c",
    }
    lines = [
        LINE.replace("Land NA", name).replace("land", slug)
        for name, slug in slug_by_name.items()
    ]
    messages = make_df(
        spark, "feed_messages", map(message, [*lines, f"{LINE},x,y", "", None])
    )
    recovered = to_normalized_arrow(
        feed_lines.parse_with_embedded_commas(messages).select(*model.FEED_FIELDS)
    ).to_pylist()
    base_record = parse_feed_line(spark, LINE)
    assert sorted(recovered, key=lambda record: record["country_name"]) == [
        {field: base_record[field] for field in model.FEED_FIELDS}
        | {"country_name": name, "country_slug": slug_by_name[name]}
        for name in (",Ö,", "One, Two")
    ]


def test_validation_reports_first_matching_rejection_reason(spark):
    expected = {
        None: ("no_payload", None),
        "": ("no_payload", 1),
        f"{LINE},,,": ("field_count", 19),
        LINE.replace("9,", "n/a,").replace("2024", ""): ("bad_count", 16),
        LINE.replace("2024", "").replace(",NA,", ",,"): ("bad_time", 16),
        LINE.replace(",NA,", ",,"): ("no_code", 16),
        LINE.replace("9,8,", ", -8 ,"): (None, 16),
    }
    validated = feed_lines.validate(
        make_df(spark, "feed_messages", map(message, expected))
    )
    actual = validated.selectExpr(
        "string(payload)", "struct(reason, field_count)"
    ).collect()
    assert {line: tuple(result) for line, result in actual} == expected


def test_invalid_utf8_does_not_corrupt_other_fields(spark):
    payload = LINE.encode().replace(b"Land", b"L\xff\xc3nd")
    record = feed_lines.parse(make_df(spark, "payload binary", [(payload,)])).first()
    assert (record.country_code, record.country_new_confirmed) == ("NA", 11)


def test_streaming_parse_matches_batch(spark, tmp_path, awkward_data):
    records = feed_lines.parse(stream_table(spark, awkward_data, "feed_messages"))
    writer = records.writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"), feed_records(spark, awkward_data)
    )


def test_reports_round_trip_through_feed_line_files(spark, tmp_path, awkward_data):
    reports = read_table(spark, awkward_data, "country_reports")
    reports = reports.filter("country_name NOT LIKE '%,%'")
    export_text(as_feed_lines(reports), "feed_line", f"{tmp_path}/lines")
    records = feed_lines.parse(spark.read.text(f"{tmp_path}/lines").toDF("payload"))
    assert_same_rows(
        records.select(*COUNTRY_FIELDS), current_reports_as_records(reports)
    )


def test_reports_round_trip_through_document_files(spark, tmp_path, awkward_data):
    reports = read_table(spark, awkward_data, "country_reports")
    export_text(as_documents(reports), "document", f"{tmp_path}/documents")
    responses = spark.read.text(f"{tmp_path}/documents").toDF("response_body")
    records = summary_documents.flatten(responses)
    assert_same_rows(
        records.select(*COUNTRY_FIELDS), current_reports_as_records(reports)
    )


def test_builds_one_document_per_timestamp_or_raises_if_oversized(spark, monkeypatch):
    count_exprs = [f"1L AS {count}" for count in model.COUNTS]
    reports = spark.range(20_000).selectExpr(
        "string(id) AS country_code",
        "'Land' AS country_name",
        "timestamp(0) report_time",
        *count_exprs,
    )
    (row,) = summary_documents.build(reports).collect()
    assert row.country_count == len(json.loads(row.document)["Countries"]) == 20_000
    monkeypatch.setattr(summary_documents, "_MAX_DOCUMENT_BYTES", len(row.document) - 1)
    with pytest.raises(Exception, match="too many countries for a document: 1970"):
        summary_documents.build(reports).collect()


@pytest.mark.parametrize("result", model.RESULTS, ids=lambda result: result.name)
def test_result_rows_round_trip_through_messages_and_stored_lines(
    spark, tiny_data, result
):
    df = analyse(result, feed_records(spark, tiny_data), iso_continents(spark))
    df = spark.createDataFrame(df.toArrow())
    messages = result_messages.encode(df, result).select("payload")
    assert_same_rows(result_messages.decode(messages, result), df)

    lines = result_messages.parse(messages, result).select(
        stored_lines.serialize(result)
    )
    stored = stored_lines.parse(lines.toDF("line_text"), result).drop("line_text")
    cast_columns = [
        col(name).try_cast(dtype.value) for name, dtype in result.stored_columns.items()
    ]
    assert_same_rows(stored, df.select(*cast_columns))


def expected_message_fields(result, row):
    """Return the expected JSON message fields for a row, in order and omitting nulls."""
    fields = [(key, row[key.lower()]) for key in result.message_keys]
    return {
        key: str(value) if isinstance(value, datetime) else value
        for key, value in fields
        if value is not None
    }


def assert_message(payload, expected_fields):
    assert list(json.loads(payload).items()) == [
        (key, pytest.approx(value, rel=1e-9) if isinstance(value, float) else value)
        for key, value in expected_fields.items()
    ]


@pytest.mark.parametrize("data", ["tiny_data", "awkward_data"])
def test_country_messages_match_report_metrics(spark, request, data):
    data_dir = request.getfixturevalue(data)
    enriched = expected_table("enrich_reports", data_dir).to_pylist()
    enriched_by_id = {row["report_id"]: row for row in enriched}
    expected = {}
    for row in expected_table("archived_reports", data_dir).to_pylist():
        row |= {f"country_{count}": row[count] for count in model.COUNTS}
        row |= {
            "extracted_timestamp": row["report_time"],
            **enriched_by_id[row["report_id"]],
        }
        expected[row["report_id"]] = expected_message_fields(model.COUNTRY_METRICS, row)

    actual = to_sorted_tuples(country_json_messages(spark, data_dir))
    assert [row[0] for row in actual] == sorted(expected)
    for report_id, payload, key_names in actual:
        assert_message(payload, expected[report_id])
        assert key_names == ",".join(expected[report_id])


def test_window_messages_match_windowed_results(spark, awkward_data):
    def get_lookup_key(topic, fields):
        key_fields = ("Continent", "Country_code", "Country_name", "window_start")
        return (topic, *map(fields.get, key_fields))

    sql_names = ["continent_weekly", "country_weekly", "top_countries"]
    expected = {
        get_lookup_key(
            result.name, expected_message_fields(result, row)
        ): expected_message_fields(result, row)
        for result, name in zip(model.WINDOWED_RESULTS, sql_names, strict=True)
        for row in expected_table(name, awkward_data).to_pylist()
    }
    for topic, payload in window_json_messages(spark, awkward_data).collect():
        assert_message(
            payload, expected.pop(get_lookup_key(topic, json.loads(payload)))
        )
    assert not expected

"""Test that polls and the feed are reconciled only over their overlapping time range."""

import json

import pytest

from epitally.formats import feed_lines
from epitally.plans.quality.reconciliation import compare_polls_with_feed
from tests.building import parse_utc, feed_line, make_df, message
from tests.comparing import to_sorted_tuples


@pytest.mark.parametrize(
    ("polled_days", "feed_days", "statuses"),
    [
        ([3, 5], [1, 9], {3: "only_polled", 5: "only_polled"}),
        ([3, 5], [1, 4], {3: "only_polled", 4: "only_feed"}),
        ([3, 5], [5, 9], {5: "different"}),
        ([3, 5], [1, 2], {}),
        ([3, 5], [6, 7], {}),
        ([3, 5], [], {}),
        ([], [1, 9], {}),
    ],
)
def test_compares_only_overlapping_time_range(spark, polled_days, feed_days, statuses):
    entries = [
        {"CountryCode": "AA", "Date": f"2024-01-0{day}T00:00:00Z"}
        for day in polled_days
    ]
    poll = (1, 1, parse_utc("2024-01-09"), json.dumps({"Countries": entries}))
    messages = [message(feed_line("AA", f"2024-01-0{day}", 1)) for day in feed_days]
    actual = compare_polls_with_feed(
        make_df(spark, "summary_polls", [poll]),
        feed_lines.parse(make_df(spark, "feed_messages", messages)),
    )
    assert {
        time.day: status for _, time, status, *_ in to_sorted_tuples(actual)
    } == statuses

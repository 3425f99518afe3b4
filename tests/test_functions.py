"""Test column expressions against known values and pure-Python reference implementations."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from epitally.functions import measures, sequences, utc, values
from epitally.model import FieldType
from tests.building import parse_utc, make_df
from tests.comparing import to_sorted_tuples

PARSE_CASES = {
    FieldType.COUNT: {
        "0": 0,
        " +12 ": 12,
        "-007": -7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        **dict.fromkeys(
            [str(2**63), "", " ", "-", "n/a", "1.0", "1e3", "1 2", "\t4", "4\n", "٣"]
        ),
    },
    FieldType.DOUBLE: {
        "1.5": 1.5,
        ".5": 0.5,
        "-2E3": -2000.0,
        **dict.fromkeys(["", ".", "NaN", "Infinity", "1d", "0x1p3"]),
    },
    FieldType.DECIMAL: {
        "2.34567899": Decimal("2.345679"),
        "0.0000005": Decimal("0.000001"),
        "1.0E-4": Decimal("0.0001"),
        "9999.9999994": Decimal("9999.999999"),
        **dict.fromkeys(["9999.9999995", "10000", "1e400", "n/a"]),
    },
    FieldType.TIME: {
        # The first timestamp falls in a DST gap in the session time zone.
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-02-29T23:59:59Z": datetime(2024, 2, 29, 23, 59, 59),
        "2024-01-01T22:00:00-05:00": datetime(2024, 1, 2, 3),
        **dict.fromkeys(
            ["", "2024", "now", "2023-02-29 00:00:00", "2024-01-01 24:00:00"]
        ),
        **dict.fromkeys(["2024-01-01 00:00:00 UTC", "2024-01-01T00:00:00+99:00"]),
    },
    FieldType.TEXT: {"": "", " NA ": " NA "},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", FieldType)
def test_invalid_values_parse_to_null_regardless_of_ansi_mode(
    spark, configure, kind, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    df = make_df(spark, "text string", [(text,) for text in [*PARSE_CASES[kind], None]])
    parsed = df.selectExpr("text", f"{values.parse_value_sql('text', kind)} AS value")
    assert dict(to_sorted_tuples(parsed)) == {**PARSE_CASES[kind], None: None}


def test_parse_strict_json_accepts_only_single_complete_object(spark):
    valid = ['{"a": 1}', ' {"a": "1"}\n']
    invalid = ['{"a": 1', '{"a": 1} x', '{"a": 1},{"a": 1}', '[{"a": 1}]']
    invalid += [
        "{'a': 1}",
        "null",
        "5",
        "",
        '{"a": 1}]',
        '{"a": 1}]junk',
        '{"a": 1},{}]',
    ]
    df = make_df(spark, "text string", [(text,) for text in valid + invalid])
    parsed = df.select(
        "text", values.parse_strict_json(col("text"), "map<string, string>")["a"]
    )
    assert dict(parsed.collect()) == dict.fromkeys(valid, "1") | dict.fromkeys(invalid)


def test_outcome_rate_exactly_matches_python_arithmetic(spark):
    def expected_rate(outcomes, confirmed):
        if confirmed is not None and confirmed <= 0:
            return 0.0
        return None if None in (outcomes, confirmed) else outcomes / confirmed * 100

    rng = random.Random(1)
    counts = [None, 0, -1, 2**40, *[rng.randrange(10**7) for _ in range(60)]]
    pairs = [(outcomes, confirmed) for outcomes in counts for confirmed in counts]
    df = make_df(spark, "outcomes bigint, confirmed bigint", pairs)
    actual = df.select("*", measures.outcome_rate("outcomes", "confirmed")).collect()
    assert {(row[0], row[1]): row[2] for row in actual} == {
        pair: expected_rate(*pair) for pair in pairs
    }


def test_growth_rate_is_range_as_percentage_of_minimum(spark):
    groups = {
        "usual": [10, 30],
        "zero": [0, 30],
        "one": [10],
        "minus": [-10, 30],
        "none": [None],
    }
    df = make_df(
        spark, "name string, n bigint", [(g, n) for g in groups for n in groups[g]]
    )
    actual = dict(
        df.groupBy("name").agg(measures.growth_rate(F.min("n"), F.max("n"))).collect()
    )
    assert actual == {
        "usual": 200.0,
        "zero": None,
        "one": 0.0,
        "minus": -400.0,
        "none": None,
    }


def test_slug_changes_only_case_and_spaces(spark):
    names = [
        "Côte d'Ivoire X",
        " Two  Spaces ",
        "TAB\tSTAYS",
        "İSTANBUL I",
        "ΟΔΟΣ ΟΔΟΣ",
        "ẞ",
        "",
    ]
    df = make_df(spark, "name string", [(name,) for name in names])
    slugs = dict(df.select("name", measures.slug("name")).collect())
    assert slugs == {name: "-".join(name.lower().split(" ")) for name in names}


@pytest.mark.parametrize(
    ("time", "week", "period", "month"),
    [
        ("2020-01-01 00:00:00", "2019-12-26", "2019-12-10", "2020-01-01"),
        ("2020-01-02 00:00:00", "2020-01-02", "2019-12-10", "2020-01-01"),
        ("1969-12-31 23:59:59", "1969-12-25", "1969-12-02", "1969-12-01"),
    ],
)
def test_windows_are_epoch_aligned_in_utc(spark, time, week, period, month):
    actual = make_df(spark, "t timestamp", [(parse_utc(time),)]).select(
        utc.week_start("t"),
        utc.window_start("t", 30),
        utc.month_of("t"),
        utc.time_text("t"),
    )
    window_starts = (datetime.fromisoformat(week), datetime.fromisoformat(period))
    assert to_sorted_tuples(actual) == [
        (*window_starts, date.fromisoformat(month), time)
    ]


@given(st.lists(st.integers(1, 40), max_size=30))
def test_last_at_most_half_matches_brute_force(totals):
    days = [3 * i for i in range(len(totals))]
    expected = [
        max((days[j] for j in range(i) if 2 * totals[j] <= total), default=None)
        for i, total in enumerate(totals)
    ]
    assert sequences.last_at_most_half(days, totals) == expected

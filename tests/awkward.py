"""Generate random input tables rich in edge cases: ties, nulls, boundary values and malformed text.

All data here, including the deliberately corrupted lines and documents, is synthetic.
"""

import json
import random
from datetime import datetime, timedelta

from epitally.formats.summary_documents import COUNT_KEYS
from epitally.model import FEED_FIELDS, RESULTS, FieldType, Result
from tests.building import parse_utc

CODES = ["AA", "AA", "AA", "BB", "BB", "CC", "NA", "aa", "AA ", "", "Global", "Ｚ", "𝒵"]
NAMES = [
    "Alpha",
    "Alpha",
    "Alpha",
    "Île  Öst",
    " alpha",
    "",
    'The "B" & <Co>',
    "One, Two",
    "\\N",
]
EDGE_CASE_COUNTS = [
    "",
    " 7 ",
    "+3",
    "-0",
    "n/a",
    "1 2",
    "1.5",
    "12.0",
    "1e3",
    "\t4",
    "٣",
    "9" * 20,
]
EDGE_CASE_NUMBERS = [
    "",
    "NaN",
    "Infinity",
    "1d",
    ".5",
    "5.",
    "1E-7",
    "9999.9999995",
    "0.0000005",
    "-2e3",
]
EDGE_CASE_TIMESTAMPS = [
    "",
    "soon",
    "2024-02-30 00:00:00",
    "2024-06-01 24:00:00",
    " 2024-06-01 00:00:00",
]

# A Thursday, so that timestamps fall on and around day, week and month boundaries.
START = parse_utc("2024-04-25")
DELAYS = [
    timedelta(hours=hours) for hours in (0, 0, 1, -1, 2, -200, 7 * 24, 14 * 24, 37 * 24)
]


class _EdgeCaseGenerator(random.Random):
    def maybe(self, value: object, null_probability: float = 0.08) -> object:
        return None if self.random() < null_probability else value

    def moment(self, days: int = 60) -> datetime:
        return START + timedelta(
            self.randrange(days), self.choice([0, 0, 0, 43_200, 86_399])
        )

    def count(self) -> int:
        return self.choice([0, 0, 1, 2, 5, -3, self.randrange(5_000), 5_000_000_000])

    def time_text(self, timestamp: datetime) -> str:
        valid_timestamps = [
            f"{timestamp:%Y-%m-%dT%H:%M:%SZ}",
            f"{timestamp:%Y-%m-%d %H:%M:%S}",
            f"{timestamp - timedelta(hours=5):%Y-%m-%dT%H:%M:%S}-05:00",
        ]
        return self.choice(
            EDGE_CASE_TIMESTAMPS if self.random() < 0.08 else valid_timestamps
        )

    def text(self, name: str, dtype: FieldType, timestamp: datetime) -> str:
        is_edge_case = self.random() < 0.08
        if dtype is FieldType.TIME:
            return self.time_text(timestamp)
        if dtype is FieldType.TEXT:
            return self.choice(CODES if name.endswith("code") else NAMES)
        if dtype is FieldType.COUNT:
            return self.choice(EDGE_CASE_COUNTS) if is_edge_case else str(self.count())
        return (
            self.choice(EDGE_CASE_NUMBERS)
            if self.random() < 0.3
            else repr(self.uniform(0, 12_000))
        )

    def json_count(self) -> object:
        edge_cases = [None, "n/a", " 8", 1.5, 12.0, True, [1], {"a": 1}, 10**20]
        return self.choice(edge_cases) if self.random() < 0.1 else self.count()

    def damaged(self, fields: list[str]) -> str:
        truncated = fields[: self.randrange(len(fields))]
        return ",".join(self.choice([fields] * 20 + [truncated, [*fields, "more"], []]))

    def damaged_json(self, value: object) -> str | None:
        text = json.dumps(value, indent=self.choice([None, 2]))
        malformed = [
            None,
            "",
            "null",
            "{}",
            text[:-1],
            f"[{text}]",
            f"{text} x",
            2 * text,
            "<html>",
        ]
        malformed += [f"{text}]", f"{text}]<html>502", f"{text},{{}}]"]
        return self.choice(malformed) if self.random() < 0.15 else text

    def feed_message(self, message_id: int) -> tuple:
        timestamp = self.moment(self.choice([4, 60]))
        line = self.damaged(
            [self.text(name, dtype, timestamp) for name, dtype in FEED_FIELDS.items()]
        )
        broker_time = (
            timestamp
            + self.choice(DELAYS)
            + timedelta(microseconds=self.choice([0, 0, 1, -1]))
        )
        offset = (
            65_400 + message_id // 2 + message_id // 97 + 200_000 * (message_id // 700)
        )
        return (
            message_id,
            None,
            self.maybe(line.encode(), 0.02),
            message_id % 2,
            offset,
            broker_time,
        )

    def country_report(self, index: int) -> tuple:
        code = self.choice(CODES) if self.random() < 0.9 else f"R{self.randrange(40)}"
        name = self.choice(NAMES) if code in CODES else f"Rare {self.randrange(150)}"
        fields = (code, name, self.moment(80), *[self.count() for _ in range(6)])
        return (index * 300_007 % 10_000_019, *map(self.maybe, fields))

    def poll(self, poll_id: int) -> tuple:
        timestamp = self.moment(4)

        def make_metrics() -> dict:
            counts = {key: self.json_count() for key in COUNT_KEYS.values()}
            return {**counts, "Date": self.time_text(timestamp)}

        def make_entry() -> object:
            text_fields = {
                "Country": self.choice(NAMES),
                "CountryCode": self.choice(CODES),
                "Slug": "s",
            }
            entry = {
                key: value
                for key, value in (text_fields | make_metrics()).items()
                if self.maybe(True)
            }
            return (
                entry
                if self.random() < 0.95
                else self.choice([None, 5, "text", [entry]])
            )

        countries = [make_entry() for _ in range(self.randrange(6))]
        document = self.choice(
            [{"Global": make_metrics(), "Countries": countries}] * 8
            + [
                {"Countries": countries, "Global": make_metrics(), "message": "fine"},
                {"Countries": countries},
                {"Global": "n/a", "Countries": countries},
                {"Global": [make_metrics()], "Countries": countries},
                {"Countries": {}, "message": "wait"},
                {"countries": countries},
                {"message": self.maybe("wait", 0.3)},
                {"Countries": []},
            ]
        )
        return (
            poll_id,
            poll_id % 3,
            timestamp + self.choice(DELAYS[:5]),
            self.damaged_json(document),
        )

    def result_texts(self, spec: Result) -> dict[str, str]:
        timestamp = (
            START + timedelta(days=7 * self.randrange(3))
            if spec.key
            else self.moment(9)
        )
        return {
            name: self.text(name, dtype, timestamp)
            for name, dtype in spec.stored_columns.items()
        }

    def result_message(self, message_id: int) -> tuple:
        spec = self.choice(RESULTS)
        fields = [
            (
                self.choice([name, name.upper(), name.title()]),
                self.maybe(_to_json_value(text)),
            )
            for name, text in (self.result_texts(spec) | {"remark": "a,\nb"}).items()
        ]
        text = self.damaged_json(
            dict(self.sample(fields, len(fields) - self.randrange(2)))
        )
        topic = spec.name if self.random() < 0.95 else "other"
        return (message_id, topic, text and text.encode(), self.moment(2))

    def landed_line(self, line_id: int) -> tuple:
        spec = self.choice(RESULTS)
        fields = [
            self.choice([text] * 12 + ["\\N"])
            for text in self.result_texts(spec).values()
        ]
        folder = spec.name if self.random() < 0.95 else "../other"
        return (line_id, folder, "part.csv", self.moment(2), self.damaged(fields))


def _to_json_value(text: str) -> object:
    """Parse the text as a JSON value, or return it unchanged if it is not valid JSON."""
    try:
        return json.loads(text, parse_constant=str)
    except ValueError:
        return text


def tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    messages = [generator.feed_message(i) for i in range(1_500)]
    duplicates = [
        (2_000 + i, None, row[2], 2, i, row[5] + generator.choice(DELAYS[:7]))
        for i, row in enumerate(generator.choices(messages, k=200))
    ]
    reports = [generator.country_report(i) for i in range(1_500)]
    return {
        "feed_messages": generator.sample(
            messages + duplicates, len(messages) + len(duplicates)
        ),
        "country_reports": reports + generator.choices(reports, k=100),
        "summary_polls": [generator.poll(i) for i in range(200)],
        "result_messages": [generator.result_message(i) for i in range(600)],
        "landed_lines": [generator.landed_line(i) for i in range(900)],
        "country_registry": [
            ("AA", "Île Öst"),
            ("BB", "ÎLE-ÖST"),
            ("R1", "A,  B "),
            ("ZZ", ""),
        ],
        "continent_map": [
            ("AA", "North"),
            ("BB", "North"),
            ("NA", "South"),
            ("YY", "West"),
        ],
    }

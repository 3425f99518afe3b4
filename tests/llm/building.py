"""Build small test corpora. All words, texts and addresses are synthetic."""

import itertools
import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"
LABELS_SCHEMA = "doc_id bigint, quality int"

_SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sta", "ve", "do", "fi", "gä", "pe", "to")
WORDS = ["".join(parts) for parts in itertools.product(_SYLLABLES, repeat=3)]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    *(
        "text_hash",
        "set_id",
        "count",
        "score",
        "words",
        "kept",
        "n_words",
        "stratum",
        "ids",
    ),
    *(
        "length",
        "offset",
        "label",
        "features",
        "scanned",
        "host",
        "rule",
        "component_id",
        "file",
    ),
)


def make_random_text(seed: int, num_words: int) -> str:
    """Return ``num_words`` random words separated by spaces."""
    return " ".join(random.Random(seed).choices(WORDS, k=num_words))


def make_edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Return (id, text) rows with nulls, duplicate rows and ids, and blank, unusual or very long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, make_random_text(5, 40)),
        (5, make_random_text(5, 40)),
        (6, make_random_text(6, 40)),
        (6, make_random_text(7, 40)),
        (None, make_random_text(8, 40)),
        (
            9,
            "İ ẞ 日本語の文 😀\u00a0\u2003 x\x00y \x1c\x1d <|endoftext|> we'll\r\n\r\n",
        ),
        (10, make_random_text(10, long_text_words)),
        (11, "z" * 20_000),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text) or (id, text, language) rows."""
    padded = [(*row, None)[:3] for row in rows]
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(*row, None, row[1] and len(row[1]) or None) for row in padded],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, lit("extra")))


def run_duckdb_sql(
    sql: str, data_dir: str | None = None, **tables: DataFrame
) -> pa.Table:
    """Run a query in DuckDB against the tables in ``data_dir`` or the given DataFrames."""
    connection = duckdb.connect()
    for name in ("documents", "pages") if data_dir else ():
        connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
            name
        )
    for name, df in tables.items():
        connection.register(name, df.toArrow())
    return connection.sql(sql).to_arrow_table()

"""Synthetic texts and document DataFrame helpers for the tests."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "two words",
    "  leading and   trailing  \n\n\nspaces \n ",
    "Ünïcödé ÉÉ 日本語のテキスト 🙂👩‍👩‍👧 é\u0301 \U0010fffd",
    "no\xa0break\u2003wide\u3000 space\x85 next\u2028 line \x1c sep",
    "nul\x00byte ▁marked▁ ▁ text \ufffd",
    "<s>special</s> <unk> <|endoftext|>x  <|endoftext|> <0x41> it's they'll 'd",
    "a" * 30_000,
    "word " * 20_000,
    " " * 5_000,
]
# Column names the operators use internally, added to test inputs to detect name collisions.
CONFLICTING_COLUMNS = (
    "row_key",
    "document",
    "others",
    "salt",
    "host",
    "kept",
    "spans",
    "place",
    "n_words",
    "ids",
    "key",
    "a.b",
)


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate seeded random text whose word trigrams are unlikely to repeat within a text or across seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 7)))
        for _ in range(n_words)
    )


def create_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable | None = None,
    sources: Iterable | None = None,
) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to test for name collisions."""
    texts = list(texts)
    table = pa.table(
        {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "source": pa.array(
                [None] * len(texts) if sources is None else sources, pa.string()
            ),
            "n_chars": pa.array(
                [None if text is None else len(text) for text in texts], pa.int64()
            ),
        }
    )
    df = spark.createDataFrame(table).repartition(3, "doc_id")
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_documents(
    result_df: DataFrame, input_df: DataFrame, expected: Iterable[tuple]
) -> None:
    """Assert the expected (doc_id, text) pairs, a consistent n_chars, and unchanged schema and extra columns."""
    assert result_df.dtypes == input_df.dtypes
    rows = result_df.collect()
    assert sorted(((row.doc_id, row.text) for row in rows), key=repr) == sorted(
        expected, key=repr
    )
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by the DataFrame's first column, which must be unique."""
    rows = df.collect()
    values_by_id = {
        row[0]: (
            tuple(row[name] for name in columns)
            if len(columns) > 1
            else row[columns[0]]
        )
        for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()

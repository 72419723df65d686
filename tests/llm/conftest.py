"""Fixtures for the corpus operator tests."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rainshed.llm import corpus, joins
from tests.llm.texts import create_documents_df


@pytest.fixture(scope="session")
def sample_folder(sample) -> str:
    return sample.inputs.folder


@pytest.fixture(scope="session")
def sample_texts(sample_folder: str) -> dict[int, str]:
    table = pq.read_table(Path(sample_folder, "documents.parquet"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture
def no_documents(spark):
    return create_documents_df(spark, [])


@pytest.fixture
def without_broadcasts(configured, monkeypatch):
    """Disable broadcast joins to exercise the plans used for a corpus too large to broadcast."""
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(corpus, "BROADCAST_KEYS", -1)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 4)

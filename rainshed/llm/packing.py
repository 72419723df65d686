"""Build training sequences by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

A document is split into full-length sequences, and the remainder into one piece per set bit of its length, longest
first. Each piece is a separate sequence, so no sequence crosses a document boundary or needs padding. Sequences of
the same length form a bucket, from which a trainer samples its batches.
"""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainshed.llm.batches import WorkerModel, map_columns, to_utf8_bytes
from rainshed.llm.corpus import sanitise_text
from rainshed.llm.tokens import json_encoder
from rainshed.operators.numbering import with_global_row_number
from rainshed.session import materialize

MAX_LENGTH = 2048
END_ID = 1
ID_BYTES = 4


def split_into_binary_lengths(n_tokens: int, max_length: int) -> list[int]:
    """Return a document's piece lengths: full-length pieces first, then descending powers of two."""
    n_full, remainder = divmod(n_tokens, max_length)
    return [max_length] * n_full + [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]


def _split_token_ids(token_ids: bytes, max_length: int) -> list[tuple[int, int, bytes]]:
    pieces, start = [], 0
    for length in split_into_binary_lengths(len(token_ids) // ID_BYTES, max_length):
        pieces.append(
            (start, length, token_ids[start * ID_BYTES : (start + length) * ID_BYTES])
        )
        start += length
    return pieces


def decompose_documents(
    documents: DataFrame,
    tokenizer_file: str | Path,
    max_length: int = MAX_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize documents and split them into power-of-two pieces, without a shuffle.

    The output has one row per piece: ``doc_id``, ``start``, ``length``, ``ids`` and ``doc_tokens``. ``ids`` holds
    little-endian unsigned 32-bit integers. ``end_id`` is appended to every document, so an empty or null text yields
    one piece of length 1. Duplicate rows are packed once per occurrence, and a null ``doc_id`` stays null.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}.")
    encoder = WorkerModel(documents.sparkSession, tokenizer_file, json_encoder)
    eos_bytes = end_id.to_bytes(ID_BYTES, "little")

    def tokenize_and_split(texts: pa.Array) -> tuple:
        encoded = [
            ids.values.to_numpy().astype("<u4").tobytes() + eos_bytes
            for ids in encoder.get()(to_utf8_bytes(texts))
        ]
        return [len(ids) // ID_BYTES for ids in encoded], [
            _split_token_ids(ids, max_length) for ids in encoded
        ]

    schema = "doc_tokens bigint, pieces array<struct<start: bigint, length: bigint, ids: binary>>"
    decomposed = map_columns(
        documents.select("doc_id", sanitise_text().alias("text")),
        tokenize_and_split,
        ["text"],
        schema,
    )
    return decomposed.select("doc_id", F.inline("pieces"), "doc_tokens")


def assign_sequence_ids(pieces: DataFrame) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (always 0), preserving the other columns.

    Ids are consecutive from 0, ordered by length, document and start.
    Only the keys are sorted: including the tokens would cause skew, as the longest pieces would land in a few tasks.
    """
    sort_keys = ["length", "doc_id", "start"]
    materialized = materialize(
        pieces.withColumn("piece_id", F.monotonically_increasing_id())
    )
    row_numbers = with_global_row_number(
        materialized.select("piece_id", *sort_keys), sort_keys, "sequence_id"
    ).drop(*sort_keys)
    numbered = materialized.join(row_numbers, "piece_id").drop("piece_id")
    return numbered.withColumns(
        {"sequence_id": F.col("sequence_id") - 1, "offset": F.lit(0).cast("bigint")}
    )


def pack(
    documents: DataFrame,
    tokenizer_file: str | Path,
    max_length: int = MAX_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Return all training sequences with their ids. Write with ``partitionBy("length")`` for one folder per bucket."""
    return assign_sequence_ids(
        decompose_documents(documents, tokenizer_file, max_length, end_id)
    )

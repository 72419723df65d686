"""Select anchors by winnowing (Schleimer, Wilkerson and Aiken, 2003) and link each to its first occurrence."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rainshed.llm.batches import (
    limit_arrow_batch_size,
    find_run_starts,
    slice_batches,
    to_utf8_bytes,
)

# Columns that flag duplicate keys within a batch, for use by ``with_first_occurrence``.
KEY_GROUP_SCHEMA = "party bigint, follows boolean"
POSITION_COLUMNS = ("doc_id", "start")
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], min_words: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        hashed_docs = [
            np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
            for text in to_utf8_bytes(batch["text"])
        ]
        word_hashes = np.concatenate(hashed_docs)
        word_counts = np.array([len(doc) for doc in hashed_docs])
        doc_ends = np.cumsum(word_counts)
        row_indices = np.repeat(np.arange(len(hashed_docs)), word_counts)
        window_starts = np.flatnonzero(
            np.arange(len(word_hashes)) + min_words <= doc_ends[row_indices]
        )
        if not len(window_starts):
            continue
        ngram_hashes = np.zeros(len(word_hashes) - anchor_words + 1, np.uint64)
        for offset in range(anchor_words):
            ngram_hashes = (
                ngram_hashes + word_hashes[offset : offset + len(ngram_hashes)]
            ) * HASH_MULTIPLIER
        anchors = (
            window_starts
            + sliding_window_view(ngram_hashes, min_words - anchor_words + 1).argmin(
                axis=1
            )[window_starts]
        )
        anchors = anchors[find_run_starts(anchors)]
        starts = (anchors - (doc_ends - word_counts)[row_indices[anchors]]).astype(
            np.int32
        )
        yield mark_duplicate_key_groups(
            _deduplicate_keys_per_row(
                ngram_hashes[anchors].view(np.int64),
                row_indices[anchors],
                starts,
                batch["doc_id"],
            )
        )


def _factorise(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as integer codes, assigned in order of first appearance."""
    return (
        pc.dictionary_encode(pa.array(values), null_encoding="encode")
        .indices.to_numpy()
        .astype(np.int64)
    )


def _deduplicate_keys_per_row(
    keys: np.ndarray, row_indices: np.ndarray, starts: np.ndarray, doc_ids: pa.Array
) -> pa.RecordBatch:
    codes = _factorise(_factorise(keys) * len(doc_ids) + row_indices)
    order = np.argsort(codes, kind="stable")
    group_starts = find_run_starts(codes[order])
    offsets = np.append(group_starts, len(order)) - np.arange(len(group_starts) + 1)
    repeat_starts = pa.ListArray.from_arrays(
        offsets,
        np.delete(starts[order], group_starts),
        mask=pa.array(np.diff(offsets) == 0),
    )
    first = order[group_starts]
    return pa.record_batch(
        [keys[first], doc_ids.take(row_indices[first]), starts[first], repeat_starts],
        ["key", *POSITION_COLUMNS, "again"],
    )


def winnow_anchors(
    documents: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Return anchors (key, doc_id, start): the lowest-hash ``anchor_words``-gram in each ``min_words``-word window.

    Selection depends only on the window's words, so identical windows yield the same anchor at the same offset.
    An anchor repeated within a document produces one row, with its later start offsets in the ``again`` array.
    """
    limit_arrow_batch_size(documents.sparkSession)
    extract = partial(_extract_anchors, min_words=min_words, anchor_words=anchor_words)
    schema = (
        f"key bigint, doc_id bigint, start int, again array<int>, {KEY_GROUP_SCHEMA}"
    )
    return documents.select("doc_id", "text").mapInArrow(extract, schema)


def mark_duplicate_key_groups(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Give rows that share a key in the batch a nonzero salt (``party``), and set ``follows`` on all but the first.

    Rows with a null key form one group in which every row has ``follows`` set.
    """
    codes = _factorise(batch["key"])
    doc_ids = batch["doc_id"].to_numpy()
    starts = batch["start"].to_numpy()
    is_null_key = batch["key"].is_null().to_numpy(zero_copy_only=False)
    in_group = (np.bincount(codes)[codes] > 1) | is_null_key
    members = np.flatnonzero(in_group & ~is_null_key)
    members = members[np.lexsort((starts[members], doc_ids[members], codes[members]))]
    is_duplicate = in_group.copy()
    is_duplicate[members[find_run_starts(codes[members])]] = False
    salts = np.where(in_group, doc_ids[0] | 1, 0)
    return batch.append_column("party", pa.array(salts)).append_column(
        "follows", pa.array(is_duplicate)
    )


def with_first_occurrence(df: DataFrame) -> DataFrame:
    """Add ``first``, the minimum (doc_id, start) per key, and drop rows whose key is unique.

    Only one row per batch and key is shuffled to that key's partition. The rest of its group is salted and gets the
    result from that row in a second window. This avoids skew even if a third of all documents share a passage, and
    the many unique keys are shuffled only once. Batches must be identical on task retry: materialise or sort their input.
    """
    salted_window = Window.partitionBy(
        "key", F.when(F.col("follows"), F.col("party")).otherwise(0)
    )
    occurrences = df.withColumns(
        {
            "first": F.min(F.struct(*POSITION_COLUMNS)).over(salted_window),
            "n_met": F.count("*").over(salted_window),
        }
    )
    occurrences = occurrences.where("party != 0 OR n_met > 1").drop("n_met")
    return occurrences.withColumn(
        "first", F.min("first").over(Window.partitionBy("key", "party"))
    ).drop("party", "follows")

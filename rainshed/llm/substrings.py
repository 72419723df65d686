"""Exact substring deduplication: remove spans that appear in an earlier document, using seed-and-extend.

1. Join documents on winnowed anchors. Each occurrence is paired only with the anchor's first occurrence, so a
   passage with a million copies yields a million seeds per anchor instead of a quadratic number of pairs.
2. Join each document to the source words around its seeds. Extend each seed word by word in both directions,
   and keep matches that reach the minimum length.
3. A window that contains a seed but differs from the first occurrence may still match a later one. Join these few
   unresolved windows, mostly at match boundaries, on a digest of their words to make the result exact.
4. Merge overlapping or adjacent matches into maximal spans and remove them.

Steps 2 to 4 run as a single query plan, in which all three reads of the texts reuse one shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rainshed.llm.anchors import (
    KEY_GROUP_SCHEMA,
    winnow_anchors,
    with_first_occurrence,
    mark_duplicate_key_groups,
)
from rainshed.llm.batches import map_rows, slice_batches, to_utf8_bytes
from rainshed.llm.corpus import restore_document_columns, pack_other_columns
from rainshed.llm.joins import salted_join
from rainshed.operators.skew import repartition_by_key
from rainshed.session import materialize, scratch_folder
from rainshed.sources.files import HadoopFileSystem

MIN_WORDS = 13
# Source documents are shuffled in blocks of this many words.
BLOCK_WORDS = 32
WORD_AND_SPACE_RE = re.compile(rb"\S+\s*")
REPEAT_SCHEMA = "struct<start: int, end: int, source_id: bigint>"
MATCH_RESULT_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "source_id": pa.int64(),
    }
)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete a write's shuffle files as soon as the write finishes."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


def _find_seeds(texts: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """Return (doc_id, start, source_id, source_start) for each occurrence of a shared anchor after the first.

    The anchors and their shuffle files use as much disk as the texts, so both are deleted before shuffling the texts.
    """
    spark = texts.sparkSession
    with HadoopFileSystem(spark).temporary_folder(scratch_folder(spark)) as temp_folder:
        anchors = materialize(
            winnow_anchors(texts.where("doc_id IS NOT NULL"), min_words, anchor_words),
            temp_folder,
        )
        starts = F.explode(
            F.array_prepend(F.coalesce("again", F.array()), F.col("start"))
        )
        pairs = with_first_occurrence(anchors).select("doc_id", starts, "first.*")
        pairs = pairs.toDF("doc_id", "start", "source_id", "source_start")
        with _eager_shuffle_cleanup(spark):
            return materialize(
                pairs.where("doc_id != source_id OR start != source_start")
            )


def _extract_word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        batch = batch.filter(batch["doc_id"].is_valid())
        blocks = []
        for text, block_nos in zip(
            to_utf8_bytes(batch["text"]), batch["block_nos"].to_pylist()
        ):
            words = text.split()
            blocks += (
                b" ".join(words[block_no * BLOCK_WORDS : (block_no + 1) * BLOCK_WORDS])
                for block_no in block_nos
            )
        sources = batch.select(["doc_id", "text_hash"]).take(
            batch["block_nos"].value_parent_indices()
        )
        columns = [
            *sources.columns,
            batch["block_nos"].flatten(),
            pa.array(blocks, pa.binary()),
        ]
        yield pa.record_batch(
            columns, names=["source_id", "source_hash", "block_no", "words"]
        )


def _join_source_blocks(
    partitioned_texts: DataFrame, seeds: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """For each document, collect the blocks of earlier documents that cover all windows around its seeds' sources."""
    anchor_start = F.col("source_start")
    word_range = (
        F.greatest(anchor_start - (min_words - anchor_words), F.lit(0)),
        anchor_start + min_words - 1,
    )
    block_no = F.explode(
        F.sequence(*(F.floor(word_no / BLOCK_WORDS) for word_no in word_range))
    ).alias("block_no")
    block_requests = materialize(
        seeds.where("source_id < doc_id")
        .select("doc_id", "source_id", block_no)
        .distinct()
    )
    requests_by_source = block_requests.groupBy(F.col("source_id").alias("place")).agg(
        F.collect_set("block_no").alias("block_nos")
    )
    schema = "source_id bigint, source_hash bigint, block_no bigint, words binary"
    blocks = partitioned_texts.join(requests_by_source, "place").mapInArrow(
        _extract_word_blocks, schema
    )
    joined_blocks = salted_join(
        block_requests, blocks, ["source_id", "block_no"], "doc_id"
    )
    return joined_blocks.groupBy(F.col("doc_id").alias("place")).agg(
        F.collect_list(F.struct(*blocks.columns)).alias("blocks")
    )


def _extend_seeds(
    words: list[bytes], seeds: list[tuple], blocks: list[dict]
) -> Iterator[tuple[int, int, int]]:
    """Extend each seed in both directions while it matches the source blocks, yielding (start, end, source_id)."""
    sources = defaultdict(lambda: defaultdict(dict))
    for block in blocks:
        indexed_words = enumerate(
            block["words"].split(), block["block_no"] * BLOCK_WORDS
        )
        sources[block["source_id"]][block["source_hash"]].update(indexed_words)
    match_ends = {}
    for seed_start, source_id, source_start in seeds:
        offset = source_start - seed_start
        for source_hash, source_words in sources[source_id].items():
            if seed_start < match_ends.get((source_hash, offset), 0):
                continue
            start = end = seed_start
            while start > 0 and words[start - 1] == source_words.get(
                start - 1 + offset
            ):
                start -= 1
            while end < len(words) and words[end] == source_words.get(end + offset):
                end += 1
            match_ends[source_hash, offset] = end
            yield start, end, source_id


def _iter_match_results(
    doc_id: int,
    words: list[bytes],
    seeds: list[tuple],
    blocks: list[dict],
    min_words: int,
    anchor_words: int,
) -> Iterator[tuple]:
    """Yield (None, start, end, source_id) per match and (digest, start, end, None) per unresolved window."""
    is_unresolved, has_earlier_source = np.zeros(
        (2, max(len(words) - min_words + 1, 0)), bool
    )
    for seed_start, source_id, _ in seeds:
        windows = slice(max(seed_start - (min_words - anchor_words), 0), seed_start + 1)
        is_unresolved[windows] = True
        if source_id < doc_id:
            has_earlier_source[windows] = True
    for start, end, source_id in _extend_seeds(words, seeds, blocks):
        if end - start >= min_words:
            is_unresolved[start : end - min_words + 1] = False
            yield None, start, end, source_id
    # A window whose anchors appear in no earlier document can only be a source, so emit its digest just once.
    seen_digests = set()
    for start in np.flatnonzero(is_unresolved).tolist():
        digest = xxh3_128_digest(b" ".join(words[start : start + min_words]))
        if digest not in seen_digests or has_earlier_source[start]:
            seen_digests.add(digest)
            yield digest, start, start + min_words, None


def _extend_seed_batches(
    batches: Iterator[pa.RecordBatch], min_words: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        rows = []
        texts = zip(
            batch["doc_id"].to_pylist(),
            batch["text_hash"].to_pylist(),
            to_utf8_bytes(batch["text"]),
        )
        for (doc_id, text_hash, text), seeds, blocks in zip(
            texts, batch["seeds"], batch["blocks"]
        ):
            if doc_id is not None:
                seeds = sorted(
                    zip(
                        *(field.to_numpy().tolist() for field in seeds.values.flatten())
                    )
                )
                results = _iter_match_results(
                    doc_id,
                    text.split(),
                    seeds,
                    blocks.as_py() or [],
                    min_words,
                    anchor_words,
                )
                rows += ((key, doc_id, text_hash, *span) for key, *span in results)
        if rows:
            yield mark_duplicate_key_groups(
                pa.record_batch(list(zip(*rows)), schema=MATCH_RESULT_SCHEMA)
            )


def _find_duplicate_spans(
    partitioned_texts: DataFrame, seeds: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """For each document, return spans covering exactly the windows that also appear in an earlier document."""
    seed_list = F.collect_set(F.struct("start", "source_id", "source_start")).alias(
        "seeds"
    )
    texts_with_seeds = partitioned_texts.join(
        seeds.groupBy(F.col("doc_id").alias("place")).agg(seed_list), "place"
    )
    texts_with_seeds = texts_with_seeds.join(
        _join_source_blocks(partitioned_texts, seeds, min_words, anchor_words),
        "place",
        "left",
    )
    extend_seeds = partial(
        _extend_seed_batches, min_words=min_words, anchor_words=anchor_words
    )
    schema = f"key binary, doc_id bigint, text_hash bigint, start int, end int, source_id bigint, {KEY_GROUP_SCHEMA}"
    candidates = with_first_occurrence(
        texts_with_seeds.sortWithinPartitions("place").mapInArrow(extend_seeds, schema)
    )
    matches = candidates.withColumn(
        "source_id", F.coalesce("source_id", "first.doc_id")
    ).where("source_id < doc_id")
    match_struct = F.struct("start", "end", "source_id", "doc_id", "text_hash")
    return matches.groupBy(F.col("doc_id").alias("place")).agg(
        F.sort_array(F.collect_list(match_struct)).alias("matches")
    )


def _remove_matched_spans(
    text: bytes | None, matches: list[dict] | None, doc_id: int | None, text_hash: int
) -> tuple:
    merged_spans = []
    for match in matches or ():
        if (match["doc_id"], match["text_hash"]) != (doc_id, text_hash):
            continue
        start, end, source_id = match["start"], match["end"], match["source_id"]
        if merged_spans and start <= merged_spans[-1][1]:
            start, prev_end, prev_source_id = merged_spans.pop()
            end, source_id = max(end, prev_end), min(source_id, prev_source_id)
        merged_spans.append((start, end, source_id))
    if not merged_spans:
        return text, len(text.split()) if text else 0, 0, []
    words = WORD_AND_SPACE_RE.findall(text)
    starts, ends, _ = zip(*merged_spans)
    remaining_text = b"".join(
        b"".join(words[end:start])
        for end, start in zip([0, *ends], [*starts, len(words)])
    )
    return remaining_text.rstrip(), len(words), sum(ends) - sum(starts), merged_spans


def remove_duplicate_spans(
    documents: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove every span of at least ``min_words`` words that also appears in a document with a smaller id.

    Returns each row's ``doc_id``, remaining ``text``, original ``n_words``, ``n_removed``, ``repeats`` and the
    passthrough columns in ``others``. Each repeat holds word offsets (end exclusive) and the id of the earliest
    document containing part of it. Text is split on ASCII whitespace; remaining words keep their trailing whitespace.

    Windows are matched against the original input. Repeats within a document, or between rows with the same id,
    are kept. Null texts and texts without repeats are unchanged. Rows with a null id are neither modified nor
    used as sources.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1.")
    # Shorter anchors are sparser but produce more spurious matches.
    anchor_words = min(max(min_words // 2, 1), 8)
    text = F.make_valid_utf8(F.col("text").cast("string")).cast("binary")
    doc_id = F.col("doc_id").cast("bigint")
    texts = documents.select(
        doc_id.alias("doc_id"), text.alias("text"), pack_other_columns(documents)
    )
    seeds = _find_seeds(texts, min_words, anchor_words)

    # Spark reuses this shuffle only if all three consumers read every column and push down no filters.
    texts = texts.withColumn("text_hash", F.xxhash64("text")).withColumn(
        "place", F.coalesce("doc_id", "text_hash")
    )
    partitioned_texts = repartition_by_key(texts, "place")
    texts_with_matches = partitioned_texts.join(
        _find_duplicate_spans(partitioned_texts, seeds, min_words, anchor_words),
        "place",
        "left",
    )
    schema = (
        f"text string, n_words bigint, n_removed bigint, repeats array<{REPEAT_SCHEMA}>"
    )
    deduplicated = map_rows(
        texts_with_matches,
        _remove_matched_spans,
        ["text", "matches", "doc_id", "text_hash"],
        schema,
    )
    return deduplicated.select(
        "others.doc_id", "text", "n_words", "n_removed", "repeats", "others"
    )


def without_repeats(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return the documents with duplicate spans removed, dropping any that consist entirely of such spans."""
    deduplicated = remove_duplicate_spans(documents, min_words).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    return restore_document_columns(deduplicated, documents, F.col("n_removed") > 0)

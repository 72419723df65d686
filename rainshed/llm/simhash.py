"""Near-duplicate detection using SimHash and a range join on per-segment popcounts.

Each fingerprint is split into segments and embedded as a point whose coordinates are the segment popcounts.
Flipping a bit changes one coordinate by 1, so the Manhattan distance between two points is a lower bound on the
Hamming distance between their fingerprints. Points within distance d differ on at most d axes. The axes are
assigned to groups, and a grid of unit cells is built for every combination that omits d groups, so two such points
share a cell in at least one grid. Within a cell, candidate pairs that pass the Manhattan bound are verified by
Hamming distance, so there are no false negatives or false positives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from rainshed.llm.batches import map_rows, rebatch_by_key
from rainshed.llm.corpus import filter_by_row_key, row_key, sanitise_text
from rainshed.llm.joins import broadcast_or_salted_join
from rainshed.operators.components import connected_components, min_reachable_nodes
from rainshed.operators.skew import repartition_by_key
from rainshed.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Narrow segments preserve most of a fingerprint's information, which minimises cell collisions.
SEGMENT_BITS = 2
# Approximate upper bound on unrelated fingerprints per cell, used to choose the grid resolution.
CELL_MATES = 64
# Cells skewed by near-duplicates are split into blocks of about this many rows. Each block pair is one work unit.
BLOCK_ROWS = 1024


def _compute_simhash(text: bytes, shingle_words: int) -> tuple[int]:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while chunk := b"".join(islice(hashes, 2**16 - 1)):
        bit_counts += (
            np.unpackbits(np.frombuffer(chunk, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(chunk) // 8
    return (
        int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True),
    )


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the ``row_key`` and SimHash ``fingerprint`` of each row.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles.
    ASCII letters are lowercased first. A text shorter than ``shingle_words`` forms a single shingle, and a text
    with no words has fingerprint 0.
    """
    texts = documents.select(
        row_key().alias("row_key"), sanitise_text().cast("binary").alias("text")
    )
    return map_rows(
        texts,
        partial(_compute_simhash, shingle_words=shingle_words),
        ["text"],
        "fingerprint bigint",
    )


def embedding(fingerprint: Column, segment_bits: int) -> Column:
    """Embed a fingerprint as a 64-bit point by encoding each segment's popcount in unary.

    The Manhattan distance between two points then equals the Hamming distance between their encodings.
    """
    unary_codes = F.lit(
        [(1 << popcount) - 1 for popcount in range(segment_bits + 1)]
    ).cast("array<bigint>")
    coordinates = []
    for start in range(0, 64, segment_bits):
        popcount = F.bit_count(
            F.shiftrightunsigned(fingerprint, start).bitwiseAND((1 << segment_bits) - 1)
        )
        coordinates.append(F.shiftleft(F.get(unary_codes, popcount), start))
    return reduce(lambda acc, coordinate: acc.bitwiseOR(coordinate), coordinates)


def build_grid_masks(n_points: int, max_distance: int, segment_bits: int) -> list[int]:
    """Return one bitmask per grid, selecting the axes it spans. Larger inputs get more and finer grids."""
    n_axes = 64 // segment_bits
    if max_distance >= n_axes:
        return [0]
    collision_prob = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits
    n_groups = min(max_distance + 2, n_axes)
    max_groups = min(3 * max_distance + 2, n_axes)
    while (
        n_groups < max_groups
        and n_points * collision_prob ** (n_axes * (1 - max_distance / n_groups))
        > CELL_MATES
    ):
        n_groups += 1
    bit_to_group = np.arange(64) // segment_bits % n_groups
    group_subsets = combinations(range(n_groups), n_groups - max_distance)
    return [
        int.from_bytes(
            np.packbits(np.isin(bit_to_group, subset)).tobytes(), signed=True
        )
        for subset in group_subsets
    ]


def _link_within_units(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all row pairs within each work unit and yield only the edges needed to preserve connectivity."""
    for batch in rebatch_by_key(batches, "unit"):
        units, points, fingerprints = (
            batch[name].to_numpy() for name in ("unit", "point", "fingerprint")
        )
        points = points.view(np.uint64)
        bits = fingerprints.view(np.uint64)
        left = roots = np.arange(batch.num_rows)
        n_following = np.searchsorted(units, units, "right") - left - 1
        for offset in count(1):
            if not len(left := left[n_following[left] >= offset]):
                break
            candidates = left[
                np.bitwise_count(points[left] ^ points[left + offset]) <= max_distance
            ]
            matches = candidates[
                np.bitwise_count(bits[candidates] ^ bits[candidates + offset])
                <= max_distance
            ]
            if len(to_merge := matches[roots[matches] != roots[matches + offset]]):
                roots = min_reachable_nodes(
                    batch.num_rows, roots[to_merge], roots[to_merge + offset]
                )[roots]
        is_non_root = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {
                "node": fingerprints[is_non_root],
                "neighbour": fingerprints[roots][is_non_root],
            }
        )


def link_fingerprints(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
) -> DataFrame:
    """Return (node, neighbour) edges with the same connected components as all pairs within ``max_distance`` bits."""
    if segment_bits not in (2, 4, 8, 16):
        raise ValueError(f"segment_bits must be 2, 4, 8 or 16, not {segment_bits}.")
    masks = build_grid_masks(distinct_fingerprints.count(), max_distance, segment_bits)
    points = distinct_fingerprints.select(
        "fingerprint", embedding(F.col("fingerprint"), segment_bits).alias("point")
    )
    cells = F.array(
        *(F.xxhash64(F.lit(mask), F.col("point").bitwiseAND(mask)) for mask in masks)
    )
    cell_points = points.withColumn("cell", F.explode(cells))

    block_counts = cell_points.groupBy("cell").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).alias("n_blocks")
    )
    cell_points = broadcast_or_salted_join(
        cell_points,
        materialize(block_counts.where("n_blocks > 1")),
        ["cell"],
        "fingerprint",
    ).fillna({"n_blocks": 1})
    cell_points = cell_points.withColumn(
        "other_block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    block_pair = F.pmod(F.xxhash64("fingerprint"), F.col("n_blocks")), "other_block"
    work_units = cell_points.select(
        F.xxhash64("cell", F.least(*block_pair), F.greatest(*block_pair)).alias("unit"),
        *points.columns,
    )
    find_edges = partial(_link_within_units, max_distance=max_distance)
    return (
        repartition_by_key(work_units, "unit")
        .sortWithinPartitions("unit")
        .mapInArrow(find_edges, "node bigint, neighbour bigint")
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = materialize(
        compute_fingerprints(documents, shingle_words)
    ).withColumn("doc_id", F.col("row_key.doc_id"))
    agg_exprs = F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(*agg_exprs)
    )

    components = connected_components(
        materialize(link_fingerprints(distinct_fingerprints, max_distance))
    )
    duplicates = distinct_fingerprints.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    duplicates = duplicates.where("n_rows > 1 OR component IS NOT NULL")
    duplicates = materialize(
        duplicates.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_ids = materialize(
        duplicates.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    component_lookup = broadcast_or_salted_join(
        duplicates, component_ids, ["component"], "fingerprint"
    ).select("fingerprint", "component_id")
    assignments = broadcast_or_salted_join(
        fingerprints, component_lookup, ["fingerprint"], "row_key"
    )
    return assignments.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Fingerprints are deduplicated before the search. Null and empty texts are matched like any other text.
    Rows with a null id are matched too, but never supply the ``component_id``, which is null only if every id
    in the component is null.
    """
    return _assign_components(documents, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, keeping one copy of the document with the minimum id in each component.

    If that id is null or shared by several texts in the component, one copy of each of those texts is kept.
    """
    is_canonical = F.bool_or(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias(
        "stays"
    )
    by_row_key = _assign_components(documents, shingle_words, max_distance).groupBy(
        "row_key"
    )
    duplicate_keys = materialize(
        by_row_key.agg(is_canonical, F.count("*").alias("n_rows")).where(
            "NOT stays OR n_rows > 1"
        )
    )
    unique_docs = filter_by_row_key(documents, duplicate_keys, "left_anti")
    keys_to_dedupe = duplicate_keys.where("stays")
    if keys_to_dedupe.isEmpty():
        return unique_docs
    exact_duplicates = filter_by_row_key(documents, keys_to_dedupe, "left_semi").select(
        row_key().alias("key"), F.struct("*").alias("row")
    )
    return unique_docs.union(exact_duplicates.dropDuplicates(["key"]).select("row.*"))

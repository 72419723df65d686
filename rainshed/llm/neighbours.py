"""Approximate nearest neighbour search by Euclidean distance, using a forest of random-projection trees.

The forest is fitted to a bounded sample and broadcast. Every row is routed to its leaf in each tree, and every
query probes its nearest leaves. Rows and queries are then grouped by leaf, and the candidates are reranked by exact
distance. Candidate pairs are never materialized as Spark rows: each task emits only its top matches per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainshed.llm.batches import map_columns, find_run_starts, rebatch_by_key
from rainshed.llm.forest import Forest
from rainshed.operators.skew import repartition_by_key
from rainshed.session import materialize

# Target block size for a leaf's rows and queries. Each (query block, row block) pair is one work unit.
BLOCK_ROWS = 2048
# A task ranks and flushes its buffered candidates once their count exceeds this limit.
HELD_CANDIDATES = 500_000
CANDIDATE_DTYPE = np.dtype([("query_id", "i8"), ("score", "f8"), ("vec_id", "i8")])
CANDIDATE_SCHEMA = "query_id bigint, score double, vec_id bigint"


@dataclass(frozen=True)
class ForestSettings:
    """Settings for fitting and searching the forest.

    ``sample_values`` caps the training sample (rows times dimensions), and therefore the size of the forest.
    Trees grow until a leaf holds about ``leaf_rows`` rows of the full dataset, as far as the sample allows. A search
    probes enough leaves to reach ``recall``, measured against brute force on the sample.
    """

    n_trees: int = 12
    leaf_rows: int = 64
    recall: float = 0.97
    sample_values: int = 1 << 21
    seed: int = 0


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return the (vec_id, embedding) rows with a non-null id and a finite, non-zero vector."""
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    vectors = df.select(F.col("vec_id").cast("bigint"), "embedding")
    return vectors.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _get_distinct_dimensions(vectors: DataFrame) -> set[int]:
    return {
        length for (length,) in vectors.select(F.size("embedding")).distinct().collect()
    }


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _fit_forest(
    vectors: DataFrame, dimensions: int, k: int, settings: ForestSettings
) -> tuple[Forest, int]:
    """Fit a forest to a sample and return it with the number of leaves to probe per query."""
    n_rows = vectors.count()
    sample_size = max(settings.sample_values // dimensions, 1)
    sample_key = F.pmod(
        F.xxhash64("vec_id", "embedding", F.lit(settings.seed)), F.lit(n_rows)
    )
    sample_df = (
        vectors.where(sample_key < sample_size + 32)
        .orderBy(sample_key, "vec_id")
        .limit(sample_size)
    )
    sample = _to_matrix(sample_df.toArrow()["embedding"].combine_chunks())
    # Each leaf gets more than k sampled rows, so a single leaf is enough to return k neighbours.
    n_leaves = max(min(n_rows // settings.leaf_rows, len(sample) // (2 * (k + 1))), 1)
    forest = Forest.fit(
        sample, settings.n_trees, n_leaves.bit_length() - 1, settings.seed
    )
    return forest, forest.leaves_needed(sample, k, settings.recall)


def _select_top_k(candidates: list[np.ndarray], k: int) -> np.ndarray:
    """Deduplicate the candidates and return the ``k`` nearest for each query."""
    rows = np.concatenate(candidates)
    rows = rows[np.lexsort((rows["vec_id"], rows["score"], rows["query_id"]))]
    rows = rows[find_run_starts(rows)]
    return rows[
        np.arange(len(rows)) - np.searchsorted(rows["query_id"], rows["query_id"]) < k
    ]


def _find_nearest_in_unit(
    ids: np.ndarray, vectors: np.ndarray, is_query: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """Shortlist candidates with a matrix product, allowing for rounding error, then compute their exact distances."""
    query_ids = ids[is_query]
    queries = vectors[is_query]
    vec_ids = ids[~is_query]
    row_vectors = vectors[~is_query]
    if not len(queries) or not len(row_vectors):
        return
    sq_norms = np.vecdot(row_vectors, row_vectors)
    approx_scores = sq_norms - 2 * queries @ row_vectors.T
    approx_scores[query_ids[:, None] == vec_ids] = np.nan
    kth = min(k, len(row_vectors)) - 1
    cutoffs = np.partition(approx_scores, kth, axis=1)[:, kth] + 1e-10 * (
        sq_norms.max() + np.vecdot(queries, queries)
    )
    pairs = np.argwhere(approx_scores <= np.nan_to_num(cutoffs, nan=np.inf)[:, None])
    for start in range(0, len(pairs), BLOCK_ROWS):
        query_idx, row_idx = pairs[start : start + BLOCK_ROWS].T
        scores = np.sqrt(
            np.square(queries[query_idx] - row_vectors[row_idx]).cumsum(axis=1)[:, -1]
        )
        yield np.asarray(
            np.rec.fromarrays(
                [query_ids[query_idx], scores, vec_ids[row_idx]], CANDIDATE_DTYPE
            )
        )


def _rerank(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    def build_top_k_batch(candidates: list[np.ndarray]) -> pa.RecordBatch:
        top_k = _select_top_k(candidates, k)
        return pa.record_batch(
            {name: np.ascontiguousarray(top_k[name]) for name in CANDIDATE_DTYPE.names}
        )

    buffer, n_buffered = [], 0
    for batch in rebatch_by_key(batches, "unit"):
        ids = batch["vec_id"].to_numpy()
        vectors = _to_matrix(batch["embedding"])
        is_query = batch["is_query"].to_numpy(zero_copy_only=False)
        for start, stop in pairwise(
            [*find_run_starts(batch["unit"].to_numpy()), batch.num_rows]
        ):
            for candidates in _find_nearest_in_unit(
                ids[start:stop], vectors[start:stop], is_query[start:stop], k
            ):
                buffer.append(candidates)
                if (n_buffered := n_buffered + len(candidates)) > HELD_CANDIDATES:
                    yield build_top_k_batch(buffer)
                    buffer, n_buffered = [], 0
    if buffer:
        yield build_top_k_batch(buffer)


def _assign_work_units(routed: DataFrame) -> DataFrame:
    """Assign rows and queries to work units by leaf. The leaf size table is broadcast, as the forest bounds it."""
    exploded = routed.withColumn("leaf", F.explode("leaves"))
    is_query = F.col("is_query")
    n_blocks = (F.ceil(F.count_if(side) / BLOCK_ROWS) for side in (is_query, ~is_query))
    leaf_sizes = (
        exploded.groupBy("leaf")
        .agg(*n_blocks)
        .toDF("leaf", "query_blocks", "row_blocks")
    )
    exploded = exploded.join(
        F.broadcast(leaf_sizes.where("query_blocks > 0 AND row_blocks > 0")), "leaf"
    )

    def choose_by_side(query_value: Column, row_value: Column) -> Column:
        return F.when(is_query, query_value).otherwise(row_value)

    query_blocks = F.col("query_blocks")
    row_blocks = F.col("row_blocks")
    other_block = F.col("other")
    own_block = F.pmod(F.xxhash64("vec_id"), choose_by_side(query_blocks, row_blocks))
    exploded = exploded.withColumn(
        "other",
        F.explode(F.sequence(F.lit(0), choose_by_side(row_blocks, query_blocks) - 1)),
    )
    unit = F.xxhash64(
        "leaf",
        choose_by_side(own_block, other_block),
        choose_by_side(other_block, own_block),
    )
    return exploded.select(unit.alias("unit"), "is_query", "vec_id", "embedding")


def _route_to_leaves(
    rows: DataFrame, queries: DataFrame, forest: Forest, n_probes: int
) -> DataFrame:
    """Union rows and queries, adding the ``leaves`` that each row belongs to or each query probes."""
    broadcast_forest = rows.sparkSession.sparkContext.broadcast(
        (forest.normals, forest.offsets)
    )

    def find_row_leaves(vectors: pa.Array) -> list:
        return [list(Forest(*broadcast_forest.value).leaves_of(_to_matrix(vectors)))]

    def find_query_leaves(vectors: pa.Array) -> list:
        traversals = map(
            Forest(*broadcast_forest.value).nearest_leaves, _to_matrix(vectors)
        )
        return [
            [
                np.fromiter(islice(traversal, n_probes), np.int32)
                for traversal in traversals
            ]
        ]

    def route(df: DataFrame, is_query: bool) -> DataFrame:
        df = df.withColumns({"is_query": F.lit(is_query), "vector": F.col("embedding")})
        return map_columns(
            df,
            find_query_leaves if is_query else find_row_leaves,
            ["vector"],
            "leaves array<int>",
        )

    return materialize(
        route(rows, False).union(
            route(repartition_by_key(queries, "vec_id").distinct(), True)
        )
    )


def _find_candidates(
    rows: DataFrame,
    queries: DataFrame,
    dimensions: int,
    k: int,
    settings: ForestSettings,
) -> DataFrame:
    """Return each task's top candidates per query, for vectors with the given number of dimensions."""
    matches_dimensions = F.size("embedding") == dimensions
    # Only the first k + 1 duplicates of a vector can appear in a result. Spark also applies this before the shuffle.
    duplicate_rank = F.dense_rank().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    rows = (
        rows.where(matches_dimensions)
        .withColumn("copy_no", duplicate_rank)
        .where(F.col("copy_no") <= k + 1)
    )
    rows = materialize(rows.drop("copy_no").distinct())
    routed = _route_to_leaves(
        rows,
        queries.where(matches_dimensions),
        *_fit_forest(rows, dimensions, k, settings),
    )
    work_units = repartition_by_key(
        _assign_work_units(routed), "unit"
    ).sortWithinPartitions("unit")
    return work_units.mapInArrow(partial(_rerank, k=k), CANDIDATE_SCHEMA)


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding``. The output has ``query_id``, ``rank`` (1-based), ``vec_id`` and the
    distance as ``score``. A query never matches its own id, ties go to the smaller id, and duplicate rows count once.
    Only rows that pass ``filter_valid_vectors`` are used, and a separate forest is fitted for each vector length.
    """
    rows = filter_valid_vectors(embeddings)
    queries = filter_valid_vectors(queries)
    candidates = embeddings.sparkSession.createDataFrame([], CANDIDATE_SCHEMA).limit(0)
    for dimensions in sorted(
        _get_distinct_dimensions(rows) & _get_distinct_dimensions(queries)
    ):
        candidates = candidates.union(
            _find_candidates(rows, queries, dimensions, k, settings)
        )
    candidates = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )

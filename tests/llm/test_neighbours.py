"""Test the forest-based approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pytest

from rainshed.llm import neighbours, queries
from rainshed.llm.forest import Forest
from rainshed.llm.neighbours import ForestSettings, nearest_neighbours


def make_embeddings(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id bigint, embedding array<float>"
    ).selectExpr("*", "1 AS score")


def recall_at_10(result, vectors, query_ids):
    """Return recall@10 against brute force, asserting that scores are exact and ranks are in order."""
    rows, n_hits = sorted(result.collect()), 0
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 11)
    ]
    for i, query_id in enumerate(query_ids):
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        top_k = [(row.score, row.vec_id) for row in rows[10 * i : 10 * i + 10]]
        assert (
            top_k
            == sorted(set(top_k))
            == [(pytest.approx(distances[id_], abs=1e-12), id_) for _, id_ in top_k]
        )
        n_hits += len(
            {id_ for _, id_ in top_k}
            & set(np.argsort(distances, kind="stable")[:10].tolist())
        )
    return n_hits / len(rows)


def test_recall_on_sample_dataset(spark, sample_folder):
    rows = sorted(queries.read_table(spark, sample_folder, "embeddings").collect())
    vectors = np.array([row.embedding for row in rows])
    assert (
        recall_at_10(
            queries.forest_neighbours(spark, sample_folder),
            vectors,
            range(0, len(rows), 100),
        )
        >= 0.9
    )


def test_recall_with_small_sample_split_leaves_and_many_duplicates(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 50)
    monkeypatch.setattr(neighbours, "HELD_CANDIDATES", 1000)
    vectors = np.random.default_rng(1).normal(size=(6000, 24)).astype(np.float32)
    vectors[::3] = vectors[0]
    df = make_embeddings(spark, enumerate(vectors.tolist()))
    result = nearest_neighbours(
        df,
        df.where("vec_id % 100 = 0"),
        settings=ForestSettings(sample_values=24 * 1000),
    )
    assert recall_at_10(result, vectors, range(0, 6000, 100)) >= 0.9


def test_search_probes_own_leaves_first_and_needs_few_on_clustered_data():
    rng = np.random.default_rng(2)
    sample = rng.normal(size=(200, 32))[rng.integers(200, size=8000)] + rng.normal(
        0, 0.1, (8000, 32)
    )
    forest = Forest.fit(sample, n_trees=4, depth=7, seed=0)
    probe_order = list(forest.nearest_leaves(sample[0]))
    assert probe_order[:4] == forest.leaves_of(sample[:1])[0].tolist()
    assert sorted(probe_order) == list(range(4 * 128))
    assert forest.leaves_needed(sample, 10, 0.97) <= 16


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (13, [1.0, 2.0]),
        (12, [1.0, -2.0]),
        (11, [1.0, 0.0]),
        (11, [1.0, 0.0]),
    ]
    df = make_embeddings(
        spark, [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 0.0])]
    )
    result = nearest_neighbours(df, df.where("vec_id <= 10"))
    assert sorted(result.collect()) == [
        (10, 1, 11, 0.0),
        (10, 2, 12, 2.0),
        (10, 3, 13, 2.0),
    ]


def test_matches_only_vectors_of_same_dimension(spark):
    df = make_embeddings(spark, enumerate([[1.0], [1.0, 1.0], [3.0], [1.0, 4.0]]))
    assert sorted(nearest_neighbours(df, df.where("vec_id < 2")).collect()) == [
        (0, 1, 2, 2.0),
        (1, 1, 3, 3.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_when_no_neighbours_exist(spark, rows):
    result = nearest_neighbours(
        make_embeddings(spark, rows), make_embeddings(spark, rows)
    )
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert result.collect() == []

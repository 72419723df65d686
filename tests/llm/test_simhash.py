"""Tests for SimHash fingerprints against a bitwise reference and for the grid join against brute-force comparison."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rainshed.llm import queries, simhash
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_documents,
    collect_by_id,
    create_documents_df,
    generate_text,
)


def compute_reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while pending_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in pending_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def cluster_brute_force(fingerprints, max_distance=3):
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return label_connected_components(fingerprints, edges)


def signed(value):
    return value - 2**64 * (value >> 63)


def make_clustered_fingerprints():
    rng = random.Random(0)
    fingerprints = {0, 2**63, 2**64 - 1}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            fingerprints.add(value)
    fingerprints |= {
        value ^ sum(1 << bit for bit in rng.sample(range(40, 64), 4))
        for _ in range(150)
    }
    # These fingerprints share an embedding but have pairwise Hamming distances of at least 4.
    fingerprints |= {0x5555555555555555 ^ (0xF << shift) for shift in range(0, 64, 4)}
    return sorted(map(signed, fingerprints))


def test_embedding_hamming_distance_equals_manhattan_distance(spark):
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in make_clustered_fingerprints()[::9]], "fingerprint bigint"
    )
    embeddings = collect_by_id(
        fingerprints_df.withColumn("point", simhash.embedding(F.col("fingerprint"), 8)),
        "point",
    )
    for left in embeddings:
        for right in embeddings:
            manhattan_distance = sum(
                abs(
                    (left >> shift & 255).bit_count()
                    - (right >> shift & 255).bit_count()
                )
                for shift in range(0, 64, 8)
            )
            assert (
                ((embeddings[left] ^ embeddings[right]) % 2**64).bit_count()
                == manhattan_distance
                <= ((left ^ right) % 2**64).bit_count()
            )


@pytest.mark.parametrize(
    ("max_distance", "segment_bits", "block_rows", "cell_mates"),
    [(3, 2, 1024, 64), (3, 2, 8, 1e-5), (4, 8, 64, 64)],
)
def test_grid_join_components_match_brute_force(
    spark, monkeypatch, max_distance, segment_bits, block_rows, cell_mates
):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(simhash, "CELL_MATES", cell_mates)
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = simhash.link_fingerprints(
        fingerprints_df, max_distance, segment_bits
    ).collect()
    assert label_connected_components(fingerprints, edges) == cluster_brute_force(
        dict(zip(fingerprints, fingerprints)), max_distance
    )


def test_clusters_edge_cases_and_large_duplicate_group(spark, without_broadcasts):
    base_text = generate_text(0, 2000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{base_text} {suffix}" for suffix in generate_text(1, 20).split()),
        *[base_text.upper()] * 30,
    ]
    result = collect_by_id(
        simhash.near_duplicates(create_documents_df(spark, texts)),
        "fingerprint",
        "component_id",
    )
    fingerprints = {
        doc_id: signed(compute_reference_simhash(text))
        for doc_id, text in enumerate(texts)
    }
    assert result == {
        doc_id: (fingerprints[doc_id], component_id)
        for doc_id, component_id in cluster_brute_force(fingerprints).items()
    }
    assert result[len(texts) - 1][1] == len(EDGE_CASE_TEXTS)


def test_simhash_query_matches_brute_force(spark, sample_folder, sample_texts):
    fingerprints = {
        doc_id: compute_reference_simhash(text) for doc_id, text in sample_texts.items()
    }
    expected = {
        doc_id: (f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in cluster_brute_force(fingerprints).items()
    }
    assert (
        collect_by_id(
            queries.simhash_components(spark, sample_folder),
            "fingerprint",
            "component_id",
        )
        == expected
    )


def test_deduplication_keeps_one_document_per_cluster(spark):
    text_a = generate_text(1)
    text_b = generate_text(2)
    text_c = generate_text(3)
    documents_df = create_documents_df(
        spark,
        [text_a, text_a, text_a, text_a, text_b, text_c, None, ""],
        ids=[5, 3, 3, None, 9, None, 1, 2],
    )
    assert_documents(
        simhash.drop_near_duplicates(documents_df),
        documents_df,
        [(3, text_a), (9, text_b), (None, text_c), (1, None)],
    )


def test_empty_input(no_documents):
    assert_documents(simhash.drop_near_duplicates(no_documents), no_documents, [])

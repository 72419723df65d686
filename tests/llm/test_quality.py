"""Tests for document metrics against a reference implementation and for filtering hosts of known quality."""

import re
from collections import Counter

import numpy as np
import pytest

from rainshed.llm import quality, queries
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_documents,
    collect_by_id,
    create_documents_df,
    generate_text,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_reference_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference_on_edge_cases(spark):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a\na\r\na\n \n \na",
        generate_text(0, 49),
        generate_text(0, 50),
        half_repeated,
        "#1 <b> 5% & |",
    ]
    result_df = quality.judge_documents(create_documents_df(spark, texts))
    assert collect_by_id(result_df, *METRIC_COLUMNS) == {
        doc_id: compute_reference_metrics(text or "")
        for doc_id, text in enumerate(texts)
    }


def test_quality_query_matches_reference_metrics_and_labels(
    spark, sample_folder, sample_texts
):
    result_df = queries.host_quality(spark, sample_folder)
    assert collect_by_id(result_df, *METRIC_COLUMNS) == {
        doc_id: compute_reference_metrics(text) for doc_id, text in sample_texts.items()
    }
    labelled_df = result_df.join(
        queries.read_table(spark, sample_folder, "labels"), "doc_id"
    ).where("n_words >= 50")
    assert (
        np.mean([row.kept == bool(row.quality) for row in labelled_df.collect()]) > 0.98
    )


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 5000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    hosts_df = spark.createDataFrame(
        list(zip(doc_counts.tolist(), failure_counts.tolist())),
        "n_documents bigint, n_failed bigint",
    )
    assert quality.fit_beta_prior(hosts_df) == pytest.approx((2, 8), rel=0.15)


def test_rejects_low_quality_host_only_with_sufficient_sample_size(
    spark, without_broadcasts
):
    counts = {f"good{i}": (18, 2) for i in range(12)} | {
        "spam": (30, 90),
        "tiny": (1, 2),
        None: (2, 30),
    }
    rows = [
        (host, is_good)
        for host, (n_good, n_bad) in counts.items()
        for is_good in [True] * n_good + [False] * n_bad
    ]
    texts = [
        generate_text(doc_id) if is_good else "too short"
        for doc_id, (_, is_good) in enumerate(rows)
    ]
    documents_df = create_documents_df(spark, texts, sources=[host for host, _ in rows])
    expected = {
        doc_id: is_good and host != "spam"
        for doc_id, (host, is_good) in enumerate(rows)
    }
    assert collect_by_id(quality.judge_documents(documents_df), "kept") == expected


def test_filters_rows_with_duplicate_or_null_ids_independently(spark):
    good_text, symbol_heavy_text = generate_text(1), generate_text(2).replace(
        " ", "### "
    )
    documents_df = create_documents_df(
        spark,
        [good_text, good_text, symbol_heavy_text, good_text, None],
        ids=[1, 1, 1, None, None],
    )
    assert_documents(
        quality.keep_good(documents_df),
        documents_df,
        [(1, good_text), (1, good_text), (None, good_text)],
    )


def test_empty_input(no_documents):
    assert_documents(quality.keep_good(no_documents), no_documents, [])

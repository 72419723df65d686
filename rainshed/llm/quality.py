"""Quality filters for documents and their source hosts.

A host whose pages mostly fail the rules also produces low-quality pages that the rules miss. Failure rates are
unreliable for hosts with few pages, so each rate is shrunk towards a beta prior fitted to all hosts.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainshed.llm.batches import map_rows
from rainshed.llm.corpus import filter_by_row_key, row_key, sanitise_text
from rainshed.llm.joins import broadcast_or_salted_join
from rainshed.session import materialize

SYMBOLS = b"#*$%&|<>"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_dup_line_words",
)
# Lower and upper bounds on the prior's weight, in documents, regardless of the variance between hosts.
PRIOR_WEIGHTS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules. Percentages are relative to a document's words or a host's documents."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 25
    max_dup_line_percent: int = 30
    max_host_failure_percent: int = 60

    def base_failed(self) -> Column:
        """Return whether a document is too short or has too many repeated words."""
        return (F.col("n_words") < self.min_words) | _exceeds(
            "n_repeat_words", self.max_repeat_percent
        )

    def failed(self) -> Column:
        """Return whether a document fails the base rules or has too many symbols or duplicate lines."""
        exceeds_dup_lines = _exceeds("n_dup_line_words", self.max_dup_line_percent)
        return (
            self.base_failed()
            | _exceeds("n_symbols", self.max_symbol_percent)
            | exceeds_dup_lines
        )


def _exceeds(metric: str, percent: int) -> Column:
    return 100 * F.col(metric) > percent * F.col("n_words")


def _compute_text_metrics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    distinct_lines = set(lines)
    n_dup_lines = len(lines) - len(distinct_lines)
    n_dup_line_words = (
        len(words) - sum(len(line.split()) for line in distinct_lines)
        if n_dup_lines
        else 0
    )
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    return (
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        n_dup_lines,
        _count_repeated_words(words),
        n_dup_line_words,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigram_ids = np.fromiter(
        map({}.setdefault, zip(words, words[1:], words[2:]), count()), np.int64
    )
    is_repeated = np.bincount(trigram_ids)[trigram_ids] > 1
    return (
        np.count_nonzero(np.convolve(is_repeated, [1, 1, 1]))
        if is_repeated.any()
        else 0
    )


def compute_quality_metrics(
    documents: DataFrame,
    rules: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """Return each row's ``row_key``, ``host``, quality metrics, ``base_failed`` and ``failed``.

    Words are split on ASCII whitespace. A duplicate line is a non-blank line equal to an earlier one. A repeated
    word is part of a word trigram that occurs more than once in the text.
    """
    texts = documents.select(
        row_key(host).alias("row_key"),
        F.col(host).alias("host"),
        sanitise_text().cast("binary").alias("text"),
    )
    metrics = map_rows(
        texts,
        _compute_text_metrics,
        ["text"],
        ", ".join(f"{name} bigint" for name in METRIC_COLUMNS),
    )
    return metrics.withColumns(
        {"base_failed": rules.base_failed(), "failed": rules.failed()}
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the prior's alpha and beta by the method of moments.

    Hosts are weighted equally, so a very large host cannot dominate the prior. Part of the variance in failure rates
    is sampling noise; the remainder determines the prior's weight.
    """
    rate = F.col("n_failed") / F.col("n_documents")
    mean, variance, noise = host_stats.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n_documents"))
    ).first()
    if mean is None:
        return 1.0, 1.0
    min_weight, max_weight = PRIOR_WEIGHTS
    weight = max_weight
    if 0 < mean < 1 and noise < 1:
        correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
        weight = (
            min(max(1 / correlation - 1, min_weight), max_weight)
            if correlation > 0
            else max_weight
        )
    return mean * weight, (1 - mean) * weight


def evaluate_host_quality(
    metrics: DataFrame, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return ``n_documents``, ``n_failed``, the smoothed ``host_failure_rate`` and ``host_rejected`` per host."""
    aggregations = F.count("*").alias("n_documents"), F.count_if("failed").alias(
        "n_failed"
    )
    host_stats = materialize(
        metrics.where("host IS NOT NULL").groupBy("host").agg(*aggregations)
    )
    alpha, beta = fit_beta_prior(host_stats)
    # Round so that the floating-point summation order of the moments cannot flip a result at the threshold.
    rate = F.round(
        (F.col("n_failed") + alpha) / (F.col("n_documents") + alpha + beta), 9
    )
    return host_stats.withColumns(
        {
            "host_failure_rate": rate,
            "host_rejected": rate > rules.max_host_failure_percent / 100,
        }
    )


def _apply_quality_rules(
    documents: DataFrame, rules: QualityThresholds, host: str
) -> DataFrame:
    metrics = materialize(compute_quality_metrics(documents, rules, host))
    host_stats = evaluate_host_quality(metrics, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    joined = broadcast_or_salted_join(metrics, host_stats, ["host"], "row_key").fillna(
        {"host_rejected": False}
    )
    return joined.withColumn("kept", ~F.col("failed") & ~F.col("host_rejected"))


def judge_documents(
    documents: DataFrame,
    rules: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """Return each row's quality metrics and rule results.

    A row is ``kept`` if it passes every rule and its host is not rejected. A null text has no words and fails. Rows
    with a null host skip the host check, duplicate rows each count towards their host's totals, and a value exactly
    at a threshold passes.
    """
    result_columns = (
        "base_failed",
        "kept",
        "failed",
        "host",
        "host_failure_rate",
        "host_rejected",
    )
    return _apply_quality_rules(documents, rules, host).select(
        "row_key.doc_id", *METRIC_COLUMNS, *result_columns
    )


def keep_good(
    documents: DataFrame,
    rules: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """Return the documents that ``judge_documents`` marks as ``kept``."""
    rejected_keys = materialize(
        _apply_quality_rules(documents, rules, host).where("NOT kept").select("row_key")
    )
    return filter_by_row_key(documents, rejected_keys, "left_anti", host)

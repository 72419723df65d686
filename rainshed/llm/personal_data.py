"""Detect and mask personal data (PII) by bootstrapping (based on Agichtein and Gravano, "Snowball", 2000).

Email addresses, IP addresses, card numbers and phone numbers are detected by format and serve as seeds. Their context
words are patterns, which form a bipartite graph with the identifier-like values they surround. Each round scores a
pattern by the trust of its distinct values, and high-confidence patterns propagate damped trust to all their values.
For example, an account number is detected because it shares a context with card numbers, and then yields new patterns.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainshed.llm.batches import map_rows
from rainshed.llm.corpus import (
    restore_document_columns,
    pack_other_columns,
    row_key,
    sanitise_text,
)
from rainshed.llm.joins import broadcast_or_salted_join
from rainshed.llm.mentions import (
    BASE_KINDS,
    MENTION_SCHEMA,
    SPAN_SCHEMA,
    PII_PREFILTER_RE,
    scan,
)
from rainshed.session import materialize

DISCOVERED_KIND = "identifier"
KINDS = (*BASE_KINDS, DISCOVERED_KIND)
# Decimal sums are order-independent, so the result for a pattern at the threshold is deterministic.
TRUST_TYPE = "decimal(7, 6)"


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings for pattern acceptance and trust propagation.

    A pattern needs at least ``min_support`` trusted values and a mean trust of at least ``min_confidence``. The mean
    is smoothed with one extra untrusted value. A value's trust is ``damping`` times the confidence of its best
    pattern, so trust decays with each hop from the seeds.
    """

    min_support: int = 3
    min_confidence: float = 0.6
    damping: float = 0.9


class BootstrapResult(NamedTuple):
    """Accepted patterns (pattern, confidence, support, round_no) and trusted values (instance, trust)."""

    patterns: DataFrame
    instances: DataFrame


def scan_documents(documents: DataFrame) -> DataFrame:
    """Materialize each row's ``row_key``, ``base`` spans and ``mentions``, so later steps don't need the text."""
    texts = documents.select(row_key().alias("row_key"), sanitise_text().alias("text"))
    return materialize(
        map_rows(
            texts,
            scan,
            ["text"],
            f"base array<{SPAN_SCHEMA}>, mentions array<{MENTION_SCHEMA}>",
        )
    )


def bootstrap_patterns(
    scanned: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> BootstrapResult:
    """Iteratively score the corpus-wide pattern-value graph until no new pattern is accepted.

    Edges are deduplicated. A pattern's confidence is fixed when it is accepted, so the values it discovers cannot
    feed back into its own score.
    """
    mentions = scanned.select(F.inline("mentions"))
    edges = materialize(
        mentions.select("instance", F.explode("patterns").alias("pattern")).distinct()
    )
    seeds = mentions.where("is_seed").select(
        "instance", F.lit(1).cast(TRUST_TYPE).alias("trust")
    )
    instances = materialize(seeds.distinct())
    schema = "pattern string, confidence double, support bigint, round_no int"
    patterns = scanned.sparkSession.createDataFrame([], schema).limit(0)

    confidence = (F.sum("trust").cast("double") / (F.count("*") + 1)).alias(
        "confidence"
    )
    meets_thresholds = (F.col("confidence") >= settings.min_confidence) & (
        F.col("support") >= settings.min_support
    )
    for round_no in count(1):
        edges_by_pattern = broadcast_or_salted_join(
            edges, instances, ["instance"], "pattern"
        ).groupBy("pattern")
        eligible = edges_by_pattern.agg(
            confidence, F.count("trust").alias("support")
        ).where(meets_thresholds)
        new_patterns = materialize(
            eligible.join(patterns, "pattern", "left_anti").withColumn(
                "round_no", F.lit(round_no)
            )
        )
        if new_patterns.isEmpty():
            break
        patterns = patterns.unionByName(new_patterns)
        matches = broadcast_or_salted_join(
            edges, new_patterns, ["pattern"], "instance", "inner"
        )
        matches = matches.select(
            "instance",
            (F.col("confidence") * settings.damping).cast(TRUST_TYPE).alias("trust"),
        )
        instances = materialize(
            instances.union(matches)
            .groupBy("instance")
            .agg(F.max("trust").alias("trust"))
        )
    return BootstrapResult(patterns, instances)


def _detect_pii_spans(documents: DataFrame, settings: BootstrapSettings) -> DataFrame:
    scanned = scan_documents(documents)
    candidates = scanned.select("row_key", F.inline("mentions")).where("NOT is_seed")
    trusted = broadcast_or_salted_join(
        candidates,
        bootstrap_patterns(scanned, settings).instances,
        ["instance"],
        "row_key",
        "inner",
    )
    span_struct = F.struct(
        "start", F.lit(KINDS.index(DISCOVERED_KIND)).alias("kind_no"), "end"
    )
    discovered = trusted.groupBy("row_key").agg(
        F.collect_set(span_struct).alias("discovered")
    )

    sorted_spans = F.sort_array(F.concat("base", F.coalesce("discovered", F.array())))
    kinds = F.lit(list(KINDS))
    spans = F.transform(
        sorted_spans, lambda span: F.struct(kinds[span.kind_no], span.start, span.end)
    )
    spans = spans.cast("array<struct<kind: string, start: int, end: int>>")
    return scanned.join(discovered, "row_key", "left").select(
        "row_key", spans.alias("spans")
    )


def find_personal_data(
    documents: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``: (kind, start, end) structs sorted by start, then KINDS order.

    Offsets are in code points, and ends are exclusive. A value discovered by any pattern is flagged wherever it
    occurs. An empty or null text has no spans.
    """
    return _detect_pii_spans(documents, settings).select("row_key.doc_id", "spans")


def _mask_spans(text: str, spans: list[dict] | None) -> tuple[str, bool]:
    parts, position = [], 0
    for span in spans or ():
        if span["start"] >= position:
            parts += text[position : span["start"]], f"[{span['kind'].upper()}]"
        position = max(position, span["end"])
    return "".join(parts) + text[position:], bool(parts)


def mask_personal_data(
    documents: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Return all documents with each PII span replaced by a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one mask. Texts without spans, including nulls, are unchanged. Texts with no
    digit or @ skip the shuffle entirely.
    """
    may_contain_pii = sanitise_text().rlike(PII_PREFILTER_RE.pattern)
    candidates = documents.where(may_contain_pii)
    spans = materialize(
        _detect_pii_spans(candidates, settings)
        .where(F.size("spans") > 0)
        .dropDuplicates(["row_key"])
    )
    rows = candidates.select(
        row_key().alias("row_key"),
        sanitise_text().alias("text"),
        pack_other_columns(documents),
    )
    rows = rows.join(spans, "row_key", "left").drop("row_key")
    masked = map_rows(
        rows, _mask_spans, ["text", "spans"], "text string, is_changed boolean"
    )
    return documents.where(~may_contain_pii).union(
        restore_document_columns(masked, documents, F.col("is_changed"))
    )

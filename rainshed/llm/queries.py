"""Queries that run each corpus operator on a full table, hashing large outputs so that runs can be compared.

``folder`` contains ``documents.parquet``, ``pages.parquet`` and ``embeddings.parquet``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainshed.llm import (
    main_text,
    neighbours,
    packing,
    personal_data,
    quality,
    sentence_pieces,
    simhash,
    substrings,
)
from rainshed.llm.chunks import get_vocabulary_path
from rainshed.llm.mentions import BASE_KINDS
from rainshed.llm.token_counts import count_tokens
from rainshed.llm.urls import ALLOW, BLOCK, Rule, judge_urls
from rainshed.session import scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
QUERY_STRIDE = 100
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token count, with hashes of the token ids and the decoded text."""
    return sentence_pieces.encode_and_decode(
        read_table(spark, folder), get_vocabulary_path(PIECE_MODEL)
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source host pass the rules."""
    return quality.judge_documents(read_table(spark, folder))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    texts = main_text.extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def with_checksums(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Replace each piece's token ids with their CRC-32 checksum."""
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        *extra_columns,
    )


def binary_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Split documents into power-of-two pieces and assign each piece a training sequence id."""
    pieces = packing.decompose_documents(
        read_table(spark, folder), get_vocabulary_path(BYTE_TOKENIZER)
    )
    return packing.assign_sequence_ids(with_checksums(pieces))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed, with the matching rule or terms."""
    results = judge_urls(read_table(spark, folder, "pages"), URL_RULES)
    return results.withColumns(
        {column: F.array_join(column, ",") for column in ("strict_terms", "soft_terms")}
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII counts per base kind, a hash of those format-based spans, and all spans as text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return personal_data.find_personal_data(read_table(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    components = simhash.near_duplicates(read_table(spark, folder))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def cached_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts. Queries persist no tables, so the cache starts empty."""
    cache_folder = f"{scratch_folder(spark)}/token-counts-{uuid.uuid4().hex}"
    counts = count_tokens(
        read_table(spark, folder), get_vocabulary_path(BYTE_TOKENIZER), cache_folder
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in spans duplicated from earlier documents, and hash the remaining words."""
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = substrings.remove_duplicate_spans(
        read_table(spark, folder).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def forest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten approximate nearest neighbours of every hundredth embedding."""
    embeddings = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % QUERY_STRIDE == 0)
    )

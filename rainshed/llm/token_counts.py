"""Token counting with a digest-keyed cache, so each text is encoded only once per tokenizer."""

from __future__ import annotations

import hashlib
from pathlib import Path

import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainshed.llm.batches import WorkerModel, map_columns, to_utf8_bytes
from rainshed.llm.corpus import sanitise_text
from rainshed.llm.joins import broadcast_or_salted_join
from rainshed.llm.tokens import json_encoder
from rainshed.session import materialize
from rainshed.sources.files import HadoopFileSystem


class TokenCountCache:
    """Append-only Parquet cache of (digest, n_tokens) rows, partitioned by tokenizer version.

    The version is a hash of the tokenizer file and library version, so changing either invalidates the cache.
    Reruns and concurrent jobs may append the same digest and count twice; duplicates are removed during lookup.
    """

    def __init__(
        self, spark: SparkSession, folder: str, tokenizer_file: str | Path
    ) -> None:
        version_hash = hashlib.sha256(
            tokenizers.__version__.encode() + Path(tokenizer_file).read_bytes()
        )
        self._spark = spark
        self._folder = f"{folder}/tokenizer_version={version_hash.hexdigest()}"

    def read(self) -> DataFrame:
        """Return the cached token counts, or an empty DataFrame if the cache does not exist yet."""
        schema = "digest binary, n_tokens bigint"
        if not HadoopFileSystem(self._spark).exists(self._folder):
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.schema(schema).parquet(self._folder)

    def append(self, counts: DataFrame) -> None:
        """Append new token counts to the cache."""
        counts.select("digest", "n_tokens").write.mode("append").parquet(self._folder)


def count_tokens(
    documents: DataFrame, tokenizer_file: str | Path, cache_folder: str
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``was_cached`` for each row.

    Null and empty texts have 0 bytes and 0 tokens. Normalisation preserves token counts: nulls become empty
    strings and bytes are coerced to valid UTF-8. The cache is keyed by SHA-256 digest. Only one document is
    fetched and encoded per cache miss, so a heavily duplicated text is encoded once and causes no task skew.
    """
    cache = TokenCountCache(documents.sparkSession, cache_folder, tokenizer_file)
    texts = documents.select("doc_id", sanitise_text().alias("text")).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    digests = materialize(
        texts.select(
            "doc_id", "digest", F.octet_length("text").cast("bigint").alias("n_bytes")
        )
    )

    doc_id_hash = F.xxhash64("doc_id")
    distinct_digests = digests.groupBy("digest").agg(F.min(doc_id_hash).alias("holder"))
    lookup_results = distinct_digests.join(cache.read(), "digest", "left").groupBy(
        "digest", "holder"
    )
    lookup_results = materialize(
        lookup_results.agg(F.min("n_tokens").alias("n_tokens"))
    )
    counts = lookup_results.where("n_tokens IS NOT NULL").select(
        "digest", "n_tokens", F.lit(True).alias("was_cached")
    )

    cache_misses = materialize(
        lookup_results.where("n_tokens IS NULL").select("holder", "digest")
    )
    if not cache_misses.isEmpty():
        uncached_texts = texts.select(
            doc_id_hash.alias("holder"), "digest", "text"
        ).join(cache_misses, cache_misses.columns, "left_semi")
        new_counts = materialize(
            _compute_token_counts(
                uncached_texts.dropDuplicates(cache_misses.columns), tokenizer_file
            )
        )
        cache.append(new_counts)
        counts = counts.unionByName(new_counts.withColumn("was_cached", F.lit(False)))
    return broadcast_or_salted_join(digests, counts, ["digest"], "doc_id").select(
        "doc_id", "n_bytes", "n_tokens", "was_cached"
    )


def _compute_token_counts(texts: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    encoder = WorkerModel(texts.sparkSession, tokenizer_file, json_encoder)
    return map_columns(
        texts.select("digest", "text"),
        lambda batch: [
            pc.list_value_length(encoder.get()(to_utf8_bytes(batch))).to_numpy()
        ],
        ["text"],
        "n_tokens bigint",
    )

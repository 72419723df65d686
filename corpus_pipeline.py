"""Build training sequences from raw documents: filter, deduplicate, mask and pack.

Each stage consumes the output of the previous one. See the operators' docstrings for how nulls, empty texts
and duplicate rows are handled; extra columns pass through every stage except the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rainshed.llm import packing, personal_data, quality, simhash, substrings
from rainshed.llm.chunks import get_vocabulary_path
from rainshed.llm.queries import BYTE_TOKENIZER, read_table, with_checksums
from rainshed.session import materialize, scratch_folder, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a rejected source."""
    return quality.keep_good(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the first document in each group."""
    return simhash.drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that already appear in an earlier document."""
    return substrings.without_repeats(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data (PII) with a placeholder naming its type."""
    return personal_data.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row per training sequence, with token ids and their checksum."""
    return with_checksums(
        packing.pack(docs, get_vocabulary_path(BYTE_TOKENIZER)),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("mask_personal_data", mask_personal_data),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet for the next stage, then its scratch tables are deleted.
    """
    docs = read_table(spark, sf_dir)
    results_folder = scratch_folder(spark)
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), results_folder)
    return docs

"""Column helpers for reading a corpus and joining operator results back to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Broadcast up to this many row keys (16 bytes each) to avoid shuffling the document text.
BROADCAST_KEYS = 250_000


def sanitise_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def row_key(*extra_columns: str) -> Column:
    """Build a composite key from ``doc_id`` and a hash of the text and ``extra_columns``, as ids may be null or reused."""
    return F.struct(
        "doc_id", F.xxhash64(sanitise_text(), *extra_columns).alias("content_hash")
    )


def filter_by_row_key(
    documents: DataFrame, keys: DataFrame, how: str, *extra_columns: str
) -> DataFrame:
    """Semi or anti join documents to materialised ``keys`` on ``row_key``, avoiding column name collisions."""
    keys = keys.select("row_key")
    keys = F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys
    wrapped = documents.select(
        row_key(*extra_columns).alias("row_key"), F.struct("*").alias("document")
    )
    return wrapped.join(keys, "row_key", how).select("document.*")


def pack_other_columns(documents: DataFrame) -> Column:
    """Pack all columns except ``text`` into an ``others`` struct to avoid collisions with intermediate columns."""
    return F.struct(
        *(_quote_identifier(name) for name in documents.columns if name != "text")
    ).alias("others")


def restore_document_columns(
    rewritten: DataFrame, documents: DataFrame, is_changed: Column
) -> DataFrame:
    """Rebuild the columns of ``documents`` from ``others`` and the new ``text``, updating ``n_chars`` on changed rows."""
    columns = {name: F.col("others")[name] for name in documents.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        n_chars = F.length("text").cast(documents.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(is_changed, n_chars).otherwise(columns["n_chars"])
    return rewritten.select(*(column.alias(name) for name, column in columns.items()))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"

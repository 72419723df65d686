"""Join per-key values to a large DataFrame whose join keys may be skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainshed.operators.skew import Salting, num_shuffle_partitions

# Broadcast thresholds: maximum row count, and maximum total bytes in string and binary columns.
BROADCAST_ROWS = 50_000
BROADCAST_TEXT_BYTES = 4 << 20
MIN_ROWS_PER_SALT = 64


def salted_join(
    df: DataFrame,
    values: DataFrame,
    key: Sequence[str],
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join, salting each key that would fill more than a quarter of an average partition.

    There are at most four such hot keys per partition, so the list stays small. ``df`` is scanned three times.
    """
    rows_per_salt = df.count() // (4 * num_shuffle_partitions(df.sparkSession))
    salting = Salting(df, key, max(rows_per_salt, MIN_ROWS_PER_SALT))
    return (
        salting.split(df, row_id)
        .join(salting.copy(values), [*key, "salt"], how)
        .drop("salt")
    )


def broadcast_or_salted_join(
    df: DataFrame, values: DataFrame, key: Sequence[str], row_id: str, how: str = "left"
) -> DataFrame:
    """Broadcast ``values`` if it is small enough, otherwise use a salted join. Both inputs should be materialised."""
    size_exprs = (
        F.sum(F.octet_length(name))
        for name, dtype in values.dtypes
        if dtype in ("string", "binary")
    )
    n_rows, *text_bytes = values.agg(F.count("*"), *size_exprs).first()
    if (
        n_rows <= BROADCAST_ROWS
        and sum(filter(None, text_bytes)) <= BROADCAST_TEXT_BYTES
    ):
        return df.join(F.broadcast(values), list(key), how)
    return salted_join(df, values, key, row_id, how)

"""Mitigate data skew with salting and explicit partitioning.

Spark splits skewed join partitions based on their size in bytes. It cannot detect a small partition with
high fan-out, such as a million requests for one area that each match hundreds of rows. The joins here
count rows per key first and salt the hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainshed.session import materialize

# Target number of rows per salt bucket of a hot key.
ROWS_PER_SALT = 256
# When the other side can also be skewed, each salt bucket is joined to about this many of its rows.
OTHERS_PER_SALT = 20_000


class Salting:
    """Salt bucket counts for each join key of ``rows``. Keys that are not skewed get the single ``salt`` 0.

    The other side of the join is replicated once per bucket, which adds at most one row for every
    ``rows_per_salt`` result rows. Pass ``most_rows``, a known upper bound on rows per key, to skip
    the count when no key can exceed one bucket.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        rows_per_salt: int | None = None,
        most_rows: float = math.inf,
    ) -> None:
        self._key = list(key)
        rows_per_salt = rows_per_salt or ROWS_PER_SALT
        self.is_needed = most_rows > rows_per_salt
        if self.is_needed:
            n_salts = F.ceil(F.count("*") / rows_per_salt).alias("n_salts")
            self._crowded = materialize(
                rows.groupBy(*key).agg(n_salts).where("n_salts > 1")
            )
            self.is_needed = not self._crowded.isEmpty()

    def split(self, rows: DataFrame, row_id: str) -> DataFrame:
        """Assign each row one of its key's salts. Hashing ``row_id`` keeps this deterministic across task retries."""
        return self._with_salt(
            rows, lambda n_salts: F.pmod(F.xxhash64(row_id), n_salts)
        )

    def copy(self, others: DataFrame) -> DataFrame:
        """Replicate each row of the other side once per salt of its key."""
        return self._with_salt(
            others, lambda n_salts: F.explode(F.sequence(F.lit(0), n_salts - 1))
        )

    def _with_salt(
        self, rows: DataFrame, salt_fn: Callable[[Column], Column]
    ) -> DataFrame:
        if not self.is_needed:
            return rows.withColumn("salt", F.lit(0))
        salt = salt_fn(F.coalesce("n_salts", F.lit(1))).alias("salt")
        return rows.join(self._crowded, self._key, "left").select(*rows.columns, salt)


def num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_num_partitions(
    spark: SparkSession, n_rows: float, rows_per_task: int
) -> int:
    """Return a partition count that uses all cores and limits each task to about ``rows_per_task`` rows.

    Spark sizes tasks by compressed bytes, which is a poor estimate of the memory packed rows need once unpacked.
    """
    return max(math.ceil(n_rows / rows_per_task), spark.sparkContext.defaultParallelism)


def repartition_by_key(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition by key with the full partition count. Spark would underestimate the work from the small data size."""
    return rows.repartition(num_shuffle_partitions(rows.sparkSession), *key)


def rebalance_by_key(rows: DataFrame, *key: str) -> DataFrame:
    """Co-locate and sort rows by key so that they can be combined within a task. Spark splits skewed keys."""
    return rows.hint("rebalance", *key).sortWithinPartitions(*key)


def salted_join(
    rows: DataFrame, others: DataFrame, key: Sequence[str], row_id: str
) -> DataFrame:
    """Inner join, salting the hot keys of ``rows`` to distribute the work across all tasks. Reads ``rows`` twice."""
    salting = Salting(rows, key)
    salted_key = [*key, "salt"]
    if not salting.is_needed:
        return repartition_by_key(rows, *key).join(others, list(key))
    # Repartition both sides so that the work stays distributed whichever side Spark broadcasts.
    salted, replicated = (
        repartition_by_key(df, *salted_key)
        for df in (salting.split(rows, row_id), salting.copy(others))
    )
    return salted.join(replicated, salted_key).drop("salt")


def doubly_salted_join(
    rows: DataFrame, others: DataFrame, key: Sequence[str], row_id: str, other_id: str
) -> DataFrame:
    """Inner join like ``salted_join``, but handle skew on either side. Reads both sides twice."""
    salting = Salting(others, key, OTHERS_PER_SALT)
    replicated = salting.copy(rows).withColumnRenamed("salt", "other_salt")
    salted = salting.split(others, other_id).withColumnRenamed("salt", "other_salt")
    return salted_join(replicated, salted, [*key, "other_salt"], row_id).drop(
        "other_salt"
    )


def salted_left_join(
    rows: DataFrame, others: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Left join each row to one lookup row of ``others``, salting hot keys and null keys. Reads ``rows`` twice."""
    salting = Salting(rows, [key], OTHERS_PER_SALT)
    salt = F.when(F.isnull(key), F.xxhash64(row_id)).otherwise(F.col("salt"))
    salted = salting.split(rows, row_id).withColumn("salt", salt)
    # Keep the salt non-constant, or Spark would optimize it into a filter and shuffle by the join key alone.
    replicated = salting.copy(others).withColumn(
        "salt", F.when(F.isnotnull(key), F.col("salt"))
    )
    return salted.join(replicated, [key, "salt"], "left").drop("salt")

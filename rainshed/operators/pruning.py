"""Prune by key to avoid full table scans in runs that cover only a few areas or scenes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainshed.functions.columns import all_of

# Maximum number of keys to broadcast, assuming one or two bigints per key.
MAX_BROADCAST_KEYS = 1_000_000


class KeyFilter:
    """Filter rows by key, pushing the key range down to the Parquet scan to skip row groups outside it.

    Key statistics are computed once, unless passed as ``key_stats``: an upper bound on the count, then each column's range.
    """

    def __init__(self, keys: DataFrame, key_stats: Sequence | None = None) -> None:
        range_exprs = (F.array(F.min(name), F.max(name)) for name in keys.columns)
        n_keys, *ranges = key_stats or keys.agg(F.count("*"), *range_exprs).first()
        self._keys = keys
        self._in_range = all_of(
            F.col(name).between(*bounds) for name, bounds in zip(keys.columns, ranges)
        )
        self.are_few = n_keys <= MAX_BROADCAST_KEYS

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter rows without a shuffle. Some non-matching rows may remain.

        Use only for rows that are reduced by built-in expressions in the scan stage and then joined to the keys.
        """
        candidates = df.where(self._in_range)
        return (
            candidates.join(F.broadcast(self._keys), self._keys.columns, "semi")
            if self.are_few
            else candidates
        )

    def select(self, df: DataFrame, *split_columns: str) -> DataFrame:
        """Return exactly the matching rows. If a shuffle is needed, ``split_columns`` spread skewed keys across partitions."""
        candidates = self.narrow(df)
        join_key = [*self._keys.columns, *split_columns]
        if self.are_few:
            return candidates
        return candidates.join(
            candidates.select(*join_key)
            .distinct()
            .join(self._keys, self._keys.columns, "semi"),
            join_key,
            "semi",
        )


def prune_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply ``KeyFilter.narrow`` for a set of keys that is used only once."""
    return KeyFilter(keys).narrow(df)

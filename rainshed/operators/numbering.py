"""Consecutive row numbers for datasets too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainshed.session import materialize


def with_global_row_number(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number by numbering each range partition and adding its cumulative offset."""
    # The lower 33 bits of monotonically_increasing_id hold the row index within the partition.
    position_cols = {
        "range_no": F.spark_partition_id(),
        "row_no": F.monotonically_increasing_id() % (1 << 33) + 1,
    }
    partitioned = materialize(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumns(position_cols)
    )
    partition_sizes = dict(partitioned.groupBy("range_no").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    offset = F.get(F.lit(list(offsets)), "range_no").cast("bigint")
    return partitioned.select(*df.columns, (offset + F.col("row_no")).alias(output_col))


def with_group_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket_col: str,
    order_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per group, ordered by ``bucket_col`` (a coarse sort key) and then ``order_cols``.

    Buckets are sorted independently, so a large group can be spread over as many tasks as it has buckets.
    """
    offset = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy(bucket_col)
    ) - F.col("count")
    offsets = (
        df.groupBy(*group_cols, bucket_col)
        .count()
        .select(*group_cols, bucket_col, offset.alias("earlier"))
    )
    row_number = F.col("earlier") + F.row_number().over(
        Window.partitionBy(*group_cols, bucket_col).orderBy(*order_cols)
    )
    return df.join(offsets, [*group_cols, bucket_col]).select(
        *df.columns, row_number.alias(output_col)
    )

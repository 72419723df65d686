"""Pack grid values into short arrays and average them over areas.

The grids are by far the largest tables by row count, so they are packed before any shuffle. A
*packed row* holds one location's values in indexed slots: consecutive days, or a group of ensemble
members. Missing values are null, and bit k of the ``reported`` bitmask is set if slot k has a source
row. Packing runs map-side and deduplicates rows, reducing the row count for every downstream join,
shuffle and sort. The practical limit is about 12 slots: beyond that, the JVM takes many seconds
to compile Spark's generated code.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainshed.functions.numbers import bit_mask, has_bit, weighted_mean
from rainshed.operators.blocks import get_block_key_columns


def slot_bitmask(condition: Column) -> Column:
    """Aggregate the slots of rows matching ``condition`` into a bitmask."""
    return F.bit_or(F.when(condition, bit_mask(F.col("slot"))).otherwise(0))


@dataclass(frozen=True)
class PackedLayout:
    """A packed row layout: the array column ``values``, its ``width``, and the ``key`` columns other than location."""

    values: str
    width: int
    key: tuple[str, ...]
    add_up: Callable[[Column], Column] = F.sum

    @property
    def slots(self) -> list[Column]:
        """One column expression per slot of a packed row."""
        return [F.get(self.values, slot) for slot in range(self.width)]

    def by_slot(self, agg_func: Callable[[Column], Column], value: Column) -> Column:
        """Aggregate ``value`` separately for each ``slot`` and return the results as an array."""
        slot = F.col("slot")
        return F.array(
            *(agg_func(F.when(slot == index, value)) for index in range(self.width))
        )

    def pack(
        self,
        df: DataFrame,
        slot: Column,
        value: Column,
        *extra_keys: str,
        **aggregates: Column,
    ) -> DataFrame:
        """Pack grid cell rows into arrays. ``extra_keys`` extends the grouping key and ``aggregates`` adds columns."""
        return (
            df.withColumns({"slot": slot, "value": value})
            .groupBy("cell_id", *self.key, *extra_keys)
            .agg(
                self.by_slot(F.max, F.col("value")).alias(self.values),
                slot_bitmask(F.lit(True)).alias("reported"),
                *(aggregate.alias(name) for name, aggregate in aggregates.items()),
            )
        )

    def merge(self, partial_rows: DataFrame) -> DataFrame:
        """Merge partially populated packed rows that share a cell and key."""
        values = F.array(*map(F.max, self.slots)).alias(self.values)
        return partial_rows.groupBy("cell_id", *self.key).agg(
            values, F.bit_or("reported").alias("reported")
        )

    def area_means(self, weighted_cells: DataFrame) -> DataFrame:
        """Aggregate packed cell rows with aoi_id and weight columns into packed rows per area.

        Each slot holds the weighted mean of its non-null cell values, and ``cell_counts`` records how
        many cells contributed. Map-side partial aggregation avoids skew from large basins.
        """
        weight = F.col("weight")
        return weighted_cells.groupBy(
            "aoi_id", *self.key, *get_block_key_columns(weighted_cells)
        ).agg(
            F.array(
                *(weighted_mean(value, weight, self.add_up) for value in self.slots)
            ).alias(self.values),
            F.array(*map(F.count, self.slots)).alias("cell_counts"),
            F.bit_or("reported").alias("reported"),
        )

    def unpack(self, packed: DataFrame, output_col: str) -> DataFrame:
        """Explode packed rows into one row per reported ``slot``, with its value in ``output_col``."""
        exploded = packed.select(
            "*", F.posexplode(self.values).alias("slot", output_col)
        )
        return exploded.where(has_bit(F.col("reported"), F.col("slot")))

"""Batch and streaming readers for the raw input tables, with explicit schemas."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rainshed.functions.dates import Period
from rainshed.session import allow_duplicate_json_keys

SCHEMAS = {
    "areas": "aoi_id bigint, labels array<string>, geometry string, properties string, drains_to bigint",
    "area_uploads": "upload_id bigint, received_at timestamp, body string",
    "grid_cells": "cell_id bigint, grid_name string, lon double, lat double",
    "rain_grid": "cell_id bigint, tile_id bigint, obs_date date, precip double, published_at timestamp",
    "forecast_grid": "cell_id bigint, init_date date, member_no int, step_days int, tp double",
    "scenes": """scene_id bigint, collection_name string, platform string, acquired_at timestamp,
        cloud_cover double, orbit_state string,
        bbox struct<xmin: double, ymin: double, xmax: double, ymax: double>, published_at timestamp""",
    "scene_patches": """aoi_id bigint, scene_id bigint, resolution_m int, patch_row int, patch_col int,
        patch_size int, height int, width int, fetched_at timestamp, green array<smallint>,
        red array<smallint>, nir array<smallint>, moisture array<float>, water_label array<smallint>""",
    "radar_patches": """aoi_id bigint, scene_id bigint, resolution_m int, patch_row int, patch_col int,
        patch_size int, height int, width int, fetched_at timestamp, backscatter array<float>""",
    "water_checkpoints": "checkpoint_id bigint, epoch_no int, saved_at timestamp, model_file binary",
    "run_requests": """run_id bigint, flow_name string, requested_at timestamp, aoi_id bigint,
        start_date string, end_date string, include_outputs array<string>, data_collection string,
        search_params string, constellation string""",
    "event_posts": "post_id bigint, posted_at timestamp, body string",
    "push_messages": """message_id bigint, published_at timestamp,
        attributes struct<type: string, origin: string>, body string""",
    "task_logs": "entry_id bigint, log_name string, logged_at timestamp, payload string",
}
# The date column used to filter each grid table by period.
GRID_DATE_COLUMNS = {"rain_grid": "obs_date", "forecast_grid": "init_date"}
TABLES_WITH_JSON = (
    "areas",
    "area_uploads",
    "run_requests",
    "event_posts",
    "push_messages",
    "task_logs",
)


@dataclass(frozen=True)
class Inputs:
    """Reader for a folder that stores each table in ``SCHEMAS`` as ``<name>.parquet`` (a file or a folder of files).

    ``files_per_batch`` limits the number of files in each streaming micro-batch.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None
    replacements: Mapping[str, DataFrame] = field(default_factory=dict)

    def replacing(self, **tables: DataFrame) -> Inputs:
        """Return a copy with the given tables overridden, e.g. from a catalog, another format or a stream."""
        if unknown := sorted(set(tables) - set(SCHEMAS)):
            raise ValueError(
                f"Unknown input tables {unknown}; choose from {list(SCHEMAS)}."
            )
        return replace(self, replacements={**self.replacements, **tables})

    def read(self, name: str, period: Period | None = None) -> DataFrame:
        """Read a table with its declared schema. For grid tables, ``period`` filters by observation or run date."""
        if name in TABLES_WITH_JSON:
            allow_duplicate_json_keys(self.spark)
        if name in self.replacements:
            df = self.replacements[name]
            # Ingested rainfall is partitioned by month, so this filter enables partition pruning.
            if period and "month_start" in df.columns:
                df = df.where(period.meets_month("month_start"))
            schema = StructType.fromDDL(SCHEMAS[name])
            df = df.select(*schema.names).to(schema)
        else:
            df = self.spark.read.schema(SCHEMAS[name]).parquet(
                f"{self.folder}/{name}.parquet"
            )
        return df.where(period.holds(GRID_DATE_COLUMNS[name])) if period else df

    def read_patches(
        self,
        name: str,
        period: Period | None,
        collections: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a patch table, pruning partitions by period and collection if it has been ingested."""
        df = self.replacements.get(name)
        if df is None or not {"collection_name", "scene_month"} <= set(df.columns):
            return self.read(name)
        if period:
            df = df.where(period.meets_month("scene_month"))
        if collections is not None:
            df = df.where(F.col("collection_name").isin(sorted(collections)))
        return self.replacing(**{name: df}).read(name)

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream. A missing table raises an error, as in a batch read."""
        if name in self.replacements:
            return self.read(name)
        reader = self.spark.readStream.schema(self.read(name).schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The file stream source rejects a literal path to a single file but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

"""Build input rows and write them as Parquet."""

from __future__ import annotations

import json
import uuid
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rainshed.sources.inputs import SCHEMAS


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def rectangle(
    west: float, south: float, east: float, north: float
) -> list[list[float]]:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def polygon(*rings: list) -> str:
    return json.dumps({"type": "Polygon", "coordinates": rings})


def area(
    aoi_id: int, geometry: str | None = None, *label_names: str | None, **overrides
) -> dict:
    return {
        "aoi_id": aoi_id,
        "geometry": geometry,
        "labels": list(label_names),
        **overrides,
    }


def append_parquet_file(
    input_dir: str | Path, table_name: str, rows: list[dict]
) -> None:
    """Append one Parquet file to an input table. Columns missing from a row are written as null."""
    table_dir = Path(input_dir, f"{table_name}.parquet")
    table_dir.mkdir(exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def write_tables(input_dir: Path, **tables: list[dict]) -> str:
    for table_name in SCHEMAS:
        append_parquet_file(input_dir, table_name, tables.get(table_name, []))
    return str(input_dir)


def listed(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )

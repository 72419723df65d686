"""Apply Python functions to Arrow batches that are bounded by byte size rather than row count."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Approximate bytes of text processed per slice. A single text larger than this is never split.
SLICE_BYTES = 1 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at the slice size, unless the session already sets a limit.

    Each task and its Python worker hold several off-heap copies of a batch, which is costly at the 64 MB default.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, "1m")


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries by the cumulative size of a text or list column."""
    for batch in batches:
        values = batch[column]
        sizes = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        sizes = sizes.fill_null(0).to_numpy()
        slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES
        for start, stop in pairwise([*find_run_starts(slice_ids), batch.num_rows]):
            yield batch.slice(start, stop - start)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no key spans two batches. The caller must limit the rows per key."""
    buffered = None
    for batch in batches:
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        if last_start := find_run_starts(buffered[key].to_numpy()).max(initial=0):
            yield buffered.slice(0, last_start)
            buffered = buffered.slice(last_start)
    if buffered:
        yield buffered


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to bytes, null to empty. Word matching relies on ASCII-only ``bytes.split`` and ``bytes.lower``."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def map_columns(
    df: DataFrame, func: Callable[..., Iterable], inputs: Sequence[str], outputs: str
) -> DataFrame:
    """Replace the ``inputs`` columns with the result of calling ``func`` on their Arrow arrays.

    ``outputs`` is the DDL schema of that result. Batches are sliced by the size of the first input column.
    """
    limit_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(outputs)
    fields = list(to_arrow_schema(output_schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, inputs[0]):
            passthrough = batch.drop_columns(inputs)
            computed = zip(func(*(batch[name] for name in inputs)), fields, strict=True)
            arrays = [pa.array(values, field.type) for values, field in computed]
            yield pa.record_batch(
                [*passthrough.columns, *arrays],
                schema=pa.schema([*passthrough.schema, *fields]),
            )

    return df.mapInArrow(
        process_batches, StructType([*df.drop(*inputs).schema, *output_schema])
    )


def map_rows(
    df: DataFrame, func: Callable[..., tuple], inputs: Sequence[str], outputs: str
) -> DataFrame:
    """Like ``map_columns``, but call ``func`` once per row with Python values."""

    def apply_per_row(*arrays: pa.Array) -> Iterable:
        return zip(*map(func, *(array.to_pylist() for array in arrays)))

    return map_columns(df, apply_per_row, inputs, outputs)


class WorkerModel:
    """A model built from a small file once per Python worker and cached across tasks.

    The file is read on the driver and broadcast, so executors do not need a local copy.
    """

    MAX_BYTES = 256 << 20

    def __init__(
        self, spark: SparkSession, path: str | Path, build: Callable[[bytes], object]
    ) -> None:
        if Path(path).stat().st_size > self.MAX_BYTES:
            raise ValueError(
                f"{path} is larger than {self.MAX_BYTES} bytes, too large to broadcast."
            )
        self._shared = spark.sparkContext.broadcast(
            {"content": Path(path).read_bytes()}
        )
        self._build = build

    def get(self):
        """Return the model, building it on first use. It is cached in the broadcast value, which the worker retains."""
        cache = self._shared.value
        if "model" not in cache:
            cache["model"] = self._build(cache["content"])
        return cache["model"]

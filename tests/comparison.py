"""Compare Spark results against the reference SQL definitions, run in DuckDB."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rainshed import Inputs, plans
from rainshed.plans import definitions
from rainshed.sources.inputs import SCHEMAS


class Dataset:
    """A folder of input tables with cached results of Spark queries and reference SQL definitions."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.inputs = Inputs(spark, folder)
        self._pool = ThreadPoolExecutor(4)
        self._results: dict[str, Future] = {}
        self._defined: set[str] = set()
        self._database = duckdb.connect()
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            self._database.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)

    def start(self, names: Iterable[str]) -> None:
        """Submit queries to the background thread pool."""
        for name in names:
            if name not in self._results:
                self._results[name] = self._pool.submit(self._run, name)

    def actual(self, name: str) -> pa.Table:
        """Return the result of a Spark query."""
        self.start([name])
        return self._results[name].result()

    def expected(self, name: str) -> pa.Table:
        """Return the result of a reference SQL definition, or an input table."""
        for table_name in (
            () if name in SCHEMAS else (*definitions.resolve_dependencies(name), name)
        ):
            if table_name not in self._defined:
                self._database.execute(
                    f"CREATE TABLE {table_name} AS\n{definitions.read_definition(table_name)}"
                )
                self._defined.add(table_name)
        return self.selected(f"FROM {name}")

    def selected(self, sql: str) -> pa.Table:
        """Run arbitrary SQL against the input tables in DuckDB."""
        return self._database.sql(sql).to_arrow_table()

    def _run(self, name: str) -> pa.Table:
        return plans.get_queries()[name](
            self.inputs.spark, self.inputs.folder
        ).toArrow()


def assert_results_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-8,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared within ``tolerance``."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sortable = [field for field in actual.schema if not pa.types.is_nested(field.type)]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(sortable, key=lambda field: field.type == pa.float64())
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        assert (
            actual_col.type.id == expected_col.type.id
        ), f"{name} is {actual_col.type}, not {expected_col.type}"
        if actual_col.type == pa.float64():
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
            )
            matches |= (
                actual_col.is_null().to_numpy() & expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ],
                dtype=bool,
            )
        mismatches = np.flatnonzero(~matches)[:3]
        assert not len(
            mismatches
        ), f"{name}: {actual.take(mismatches).to_pylist()} != {expected.take(mismatches).to_pylist()}"

"""Table maintenance: list, read and compact the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rainshed.operators.rain import DAY_PACKING
from rainshed.sources.store import Store, Table
from rainshed.streaming import area_state, imagery, rain

# Streams only append to these tables; their rows are merged on read or during compaction.
COMPACTION_FUNCTIONS = {
    area_state.AREA_STATE.name: area_state.fold_state,
    imagery.IMAGE_PROGRESS.name: imagery.fold_progress,
    rain.LIVE_GRID.name: DAY_PACKING.merge,
    rain.LIVE_SCORES.name: rain.fold_scores,
}


def _get_table(store: Store, name: str) -> Table:
    tables = store.tables()
    if name not in tables:
        raise LookupError(
            f"No table '{name}' has been published; choose from {sorted(tables)}."
        )
    return tables[name]


def list_tables(store: Store) -> DataFrame:
    """List the stored tables with their current and superseded folder counts."""
    rows = [
        (name, len(store.folders(table)), len(store.superseded_folders(table)))
        for name, table in sorted(store.tables().items())
    ]
    return store.spark.createDataFrame(
        rows, "name string, n_folders int, n_superseded int"
    )


def read_table(store: Store, table: str) -> DataFrame:
    """Read a stored table by name."""
    df = store.read(_get_table(store, table))
    return COMPACTION_FUNCTIONS[table](df) if table in COMPACTION_FUNCTIONS else df


def compact_table(store: Store, table: str) -> DataFrame:
    """Compact a table written in many small batches into one folder per partition; return the table listing."""
    with store.transaction() as txn:
        txn.overwrite(_get_table(store, table), read_table(store, table))
    return list_tables(store)

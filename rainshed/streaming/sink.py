"""Commit each micro-batch to the store exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rainshed.session import scratch_scope
from rainshed.sources.store import Store, Transaction


def start_stream(
    name: str,
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[Transaction, DataFrame], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Run ``process_batch`` in one transaction per micro-batch, at ``trigger_interval`` or, if unset, until caught up.

    The batch ID is committed with the tables, so a committed batch that Spark replays after a restart is
    skipped. The checkpoint is kept under the store root so that the two stay in sync.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark), store.transaction() as change:
            if change.claim_batch(name, batch_id):
                process_batch(change, batch)

    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .start()
    )

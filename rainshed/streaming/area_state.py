"""Track the latest value of every product per area as event batches arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rainshed.jobs.intake import ingest_new_posts
from rainshed.operators import posts
from rainshed.sources.inputs import Inputs
from rainshed.sources.store import Store, Table, Transaction
from rainshed.streaming.sink import start_stream

FOLLOWED_POSTS = Table(
    "followed_posts", key=("post_id",), partition_by=("posted_month",)
)
AREA_STATE = Table("area_state", key=("aoi_id", "label"))


def fold_state(parts: DataFrame) -> DataFrame:
    """Return the latest event and the event count per area and label, preserving the input schema."""
    return posts.keep_latest_per_key(
        parts, AREA_STATE.key, ("event_date", *posts.POSTING_ORDER)
    )


def _update_area_state(change: Transaction, batch: DataFrame) -> None:
    change.append(
        AREA_STATE,
        fold_state(
            posts.explode_labels(ingest_new_posts(change, FOLLOWED_POSTS, batch))
        ),
    )


def start_area_state(
    inputs: Inputs, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start tracking the latest value per area and label. A backfill never replaces a newer event.

    Each batch appends one row per affected area and label without reading prior state. ``area_state`` merges on read.
    """
    return start_stream(
        "area_state", inputs.stream("event_posts"), store, _update_area_state, every
    )


def area_state(store: Store) -> DataFrame:
    """Read the latest event and the running event count per area and label."""
    return fold_state(store.read(AREA_STATE)).select(
        *AREA_STATE.key, "event_date", "post_id", "amount", "n_events"
    )

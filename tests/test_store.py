"""Commits are atomic, rewrite only affected partitions, and never delete committed files."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException

from rainshed.session import (
    materialize,
    scratch_folder,
    scratch_scope,
    run_concurrently,
)
from rainshed.sources.store import ConcurrentWriteError, Table
from tests.rows import listed

READINGS = Table("readings", key=("site",), partition_by=("day",))
NOTES = Table("notes")
FIRST, SECOND = date(2020, 1, 1), date(2020, 1, 2)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        values, "site int, day date, level int"
    )


@pytest.fixture
def filled(store, rows):
    with store.transaction() as txn:
        txn.append(READINGS, rows((1, FIRST, 10), (None, FIRST, 20), (3, SECOND, 30)))
    return store


def test_upsert_rewrites_only_affected_partitions(filled, rows):
    folders_before = filled.folders(READINGS)
    with filled.transaction() as txn:
        txn.upsert(READINGS, rows((None, FIRST, 21), (4, FIRST, 40)))
    assert listed(filled.read(READINGS), "site", "level") == [
        (None, 21),
        (1, 10),
        (3, 30),
        (4, 40),
    ]
    assert filled.superseded_folders(READINGS) == [
        folder for folder in folders_before if folder.endswith(str(FIRST))
    ]
    assert all(Path(folder).exists() for folder in folders_before)


def test_upsert_of_new_keys_rewrites_nothing(filled, rows):
    with filled.transaction() as txn:
        txn.upsert(READINGS, rows((4, FIRST, 40)))
    assert filled.superseded_folders(READINGS) == []
    new_folder = filled.folders(READINGS)[-1]
    with filled.transaction() as txn:
        txn.upsert(READINGS, rows((4, FIRST, 41)))
    assert filled.superseded_folders(READINGS) == [new_folder]
    assert listed(filled.read(READINGS), "level") == [(10,), (20,), (30,), (41,)]


def test_partition_values_support_special_characters(spark, store):
    table = Table("tagged", key=("tag",), partition_by=("tag",))
    tags = sorted(["a b", "50%", "a/b", "a%2Fb", "x=y", "c+d", "a*", "{a,b}"])
    for level in (1, 2):
        with store.transaction() as txn:
            txn.upsert(
                table,
                spark.createDataFrame(
                    [(tag, level) for tag in tags], "tag string, level int"
                ),
            )
    assert listed(store.read(table)) == [(tag, 2) for tag in tags]


def test_manifest_returns_latest_version(store):
    for batch_id in range(20):
        with store.transaction() as txn:
            txn.claim_batch("stream", batch_id)
        assert store.manifest()["version"] == batch_id + 1


def test_upsert_deletes_in_scope_keys_missing_from_source(filled, rows):
    with filled.transaction() as txn:
        txn.upsert(READINGS, rows(), scope=rows((3, SECOND, 0)))
    assert listed(filled.read(READINGS), "level") == [(10,), (20,)]


def test_replace_partitions_preserves_other_partitions(filled, rows):
    with filled.transaction() as txn:
        txn.replace_partitions(READINGS, rows((9, FIRST, 90)))
    assert listed(filled.read(READINGS)) == [(3, SECOND, 30), (9, FIRST, 90)]


def test_lookups_use_partition_pruning(filled, rows):
    incoming_df = rows((3, SECOND, 0), (5, SECOND, 0))
    with filled.transaction() as txn:
        assert listed(txn.unseen(READINGS, incoming_df), "site") == [(5,)]
        assert all(
            str(SECOND) in path
            for path in txn.stored_near(READINGS, incoming_df).inputFiles()
        )


def test_failed_write_commits_no_tables(filled, rows):
    with pytest.raises(SparkRuntimeException), filled.transaction() as txn:
        txn.overwrite(READINGS, rows((7, FIRST, 70)))
        txn.append(
            NOTES,
            rows((1, FIRST, 1)).selectExpr("int(raise_error('made-up fault')) AS note"),
        )
    assert filled.read(READINGS).count() == 3
    with pytest.raises(LookupError, match="notes"):
        filled.read(NOTES)


def test_reads_have_snapshot_isolation(filled, rows):
    snapshot_df = filled.read(READINGS)
    with filled.transaction() as txn:
        txn.overwrite(READINGS, rows())
    assert snapshot_df.count() == 3
    assert (
        filled.read(READINGS).isEmpty()
        and filled.read(READINGS).columns == snapshot_df.columns
    )


def test_concurrent_writes_to_different_partitions_both_commit(filled, rows):
    with filled.transaction() as slow_txn, filled.transaction() as fast_txn:
        slow_txn.upsert(READINGS, rows((1, FIRST, 11)))
        fast_txn.upsert(READINGS, rows((3, SECOND, 31)))
    assert listed(filled.read(READINGS), "level") == [(11,), (20,), (31,)]


def test_write_conflict_on_same_partition_rejects_later_commit(filled, rows):
    with pytest.raises(
        ConcurrentWriteError
    ), filled.transaction() as slow_txn, filled.transaction() as fast_txn:
        slow_txn.upsert(READINGS, rows((1, FIRST, 11)))
        fast_txn.upsert(READINGS, rows((1, FIRST, 12)))
    assert listed(filled.read(READINGS), "level") == [(12,), (20,), (30,)]


def test_transaction_rejects_second_write_to_same_table(store, rows):
    with pytest.raises(ValueError, match="already changed"), store.transaction() as txn:
        txn.append(NOTES, rows())
        txn.append(NOTES, rows())


def test_claim_batch_rejects_duplicate_batch_id(store):
    claims = []
    for batch_id in (0, 0, 1):
        with store.transaction() as txn:
            claims.append(txn.claim_batch("stream", batch_id))
    assert claims == [True, False, True]


def test_staged_files_are_deleted_after_transaction(store, rows):
    with store.transaction() as txn:
        files = [
            Path(urlparse(uri).path)
            for uri in txn.stage(rows((1, FIRST, 1))).inputFiles()
        ]
        assert all(path.exists() for path in files)
    assert files and not any(path.exists() for path in files)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [inner_df] = run_concurrently(spark, lambda: materialize(outer_df))
        files = [Path(urlparse(uri).path) for uri in inner_df.inputFiles()]
        assert inner_df.count() == 3
    assert files and not any(path.exists() for path in files)
    assert outer_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session)

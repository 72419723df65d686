"""Atomic commits across multiple result tables.

Spark's file writers can fail midway, and most jobs update several tables that must stay consistent. So every
write goes to a new folder, and a job's output becomes visible only when a small versioned manifest, which
lists the current folders of each table, is renamed into place. Committed folders are never modified
or deleted, so concurrent readers are unaffected and a failed job leaves the tables unchanged.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rainshed.functions.columns import all_of
from rainshed.session import materialize, scratch_folder, run_concurrently
from rainshed.sources.files import HadoopFileSystem


@dataclass(frozen=True)
class Table:
    """A result table. Rows with the same ``key`` are replaced together and must be in the same partition.

    Files are sorted by ``sort_by`` so that range filters on those columns can skip row groups.
    """

    name: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    file_format: str = "parquet"

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort for writing: coalesce small partitions into few files and split large ones across tasks."""
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        return (
            df.sortWithinPartitions(*self.partition_by, *self.sort_by)
            if self.sort_by
            else df
        )


class ConcurrentWriteError(RuntimeError):
    """Another job modified one of the same partitions first. Nothing was committed; rerun the job."""


class Store:
    """A collection of result tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = HadoopFileSystem(spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the shared scratch space, for one-off runs."""
        return cls(spark, f"{scratch_folder(spark)}/rainshed-store-{uuid.uuid4().hex}")

    def tables(self) -> dict[str, Table]:
        """Return the committed tables by name."""
        return {
            name: Table(**entry["layout"])
            for name, entry in self.manifest()["tables"].items()
        }

    def has(self, table: Table) -> bool:
        """Return whether the table exists in the latest manifest."""
        return table.name in self.manifest()["tables"]

    def read(self, table: Table) -> DataFrame:
        """Read the latest committed version of the table. Filters on partition columns prune whole folders."""
        entry = self._entry(table)
        return self.load(table, entry["schema"], entry["folders"])

    def folders(self, table: Table) -> list[str]:
        """Return the table's current data folders, for external readers."""
        return [
            f"{self.root}/{table.name}/{folder}"
            for folder in self._entry(table)["folders"]
        ]

    def superseded_folders(self, table: Table) -> list[str]:
        """Return folders the table no longer references. They are safe to delete while no job is running."""
        base_path = f"{self.root}/{table.name}"
        all_folders = self.files.matching(
            base_path, "/".join(["*=*"] * (1 + len(table.partition_by)))
        )
        return [
            f"{base_path}/{folder}"
            for folder in sorted(set(all_folders) - set(self._entry(table)["folders"]))
        ]

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Collect changes and commit them atomically if the block exits without an error."""
        with self.files.temporary_folder(scratch_folder(self.spark)) as staging_dir:
            change = Transaction(self, staging_dir)
            yield change
            change.publish()

    def manifest(self) -> dict:
        """Return the latest manifest: its version, each table's schema and folders, and each stream's last batch ID."""
        # Versions are contiguous, so exponential search finds the latest without listing a stream's many manifests.
        version, step = 0, 1
        while step:
            if self.files.exists(self.manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if not version:
            return {"version": 0, "tables": {}, "batches": {}}
        return json.loads(self.files.read_text(self.manifest_path(version)))

    def manifest_path(self, version: int) -> str:
        """Return the manifest path for a version."""
        return f"{self.root}/_manifests/{version:012d}.json"

    def load(self, table: Table, schema: dict, folders: list[str]) -> DataFrame:
        """Read the given folders of a table."""
        spark_schema = StructType.fromJson(schema)
        base_path = f"{self.root}/{table.name}"
        reader = self.spark.read.format(table.file_format).schema(spark_schema)
        if not folders:
            return reader.load([]).limit(0)
        df = reader.option("basePath", base_path).load(
            [f"{base_path}/{folder}" for folder in folders]
        )
        return df.select(*spark_schema.names)

    def _entry(self, table: Table) -> dict:
        tables = self.manifest()["tables"]
        if table.name not in tables:
            raise LookupError(
                f"No table '{table.name}' has been published in {self.root}."
            )
        return tables[table.name]


@dataclass(frozen=True)
class _Write:
    table: Table
    schema: dict
    added: list[str]
    replaced: list[str]


class Transaction:
    """A multi-table transaction with at most one write per table. Reads use the snapshot taken at its start."""

    def __init__(self, store: Store, staging_dir: str) -> None:
        self._store = store
        self._staging = staging_dir
        self._start = store.manifest()
        self._writes: dict[str, Callable[[], _Write]] = {}
        self._batches: dict[str, int] = {}

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame for reuse. The result is readable until the transaction ends."""
        return materialize(df, self._staging)

    def stage_all(self, *dfs: DataFrame) -> list[DataFrame]:
        """Stage independent DataFrames concurrently."""
        return run_concurrently(
            self._store.spark, *(partial(self.stage, df) for df in dfs)
        )

    def claim_batch(self, stream_name: str, batch_id: int) -> bool:
        """Record a micro-batch ID in this transaction. Return False if it was already committed."""
        if batch_id <= self._start["batches"].get(stream_name, -1):
            return False
        self._batches[stream_name] = batch_id
        return True

    def stored_near(self, table: Table, df: DataFrame) -> DataFrame:
        """Read the stored partitions that ``df`` touches. For a new table, return no rows with the schema of ``df``."""
        return self._read(table, self._folders_near(table, df), df)

    def unseen(self, table: Table, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not yet in the table."""
        return _null_safe_key_join(df, self.stored_near(table, df), table.key, "anti")

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to the table."""
        self._plan_write(table, table.arrange(df), replaced=[])

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self._plan_write(table, table.arrange(df), replaced=self._folders(table))

    def replace_partitions(
        self, table: Table, df: DataFrame, arranged: bool = False
    ) -> None:
        """Overwrite only the partitions present in ``df``. Set ``arranged`` if it is already laid out for writing."""
        self._plan_write(table, df if arranged else table.arrange(df), replaced=None)

    def upsert(
        self, table: Table, df: DataFrame, scope: DataFrame | None = None
    ) -> None:
        """Delete stored rows whose keys appear in ``scope`` (``df`` by default) and insert ``df``.

        Only the partitions of those keys are read, and only the folders containing a matching
        key are rewritten. Rows with new keys are appended.
        """
        scope = df if scope is None else scope
        affected_folders = self._folders_holding(table, scope)
        if affected_folders:
            df = df.unionByName(
                _null_safe_key_join(
                    self._read(table, affected_folders, df), scope, table.key, "anti"
                )
            )
        self._plan_write(table, table.arrange(df), replaced=affected_folders)

    def publish(self) -> None:
        """Write all tables concurrently, then commit a new manifest."""
        if not self._writes and not self._batches:
            return
        writes = dict(
            zip(
                self._writes,
                run_concurrently(self._store.spark, *self._writes.values()),
            )
        )
        while not self._switch_manifest(writes):
            continue

    def _switch_manifest(self, writes: dict[str, _Write]) -> bool:
        """Apply the writes to the latest manifest. Return False if another job committed the next version first."""
        manifest = self._store.manifest()
        for name, write in writes.items():
            start_folders = _manifest_folders(self._start, name)
            current_folders = _manifest_folders(manifest, name)
            modified_partitions = _partition_paths(
                set(start_folders) ^ set(current_folders)
            )
            if modified_partitions & _partition_paths(write.added + write.replaced):
                raise ConcurrentWriteError(
                    f"Table '{name}' changed while this job was running."
                )
            folders = sorted(set(current_folders) - set(write.replaced)) + write.added
            manifest["tables"][name] = {
                "layout": asdict(write.table),
                "schema": write.schema,
                "folders": folders,
            }
        manifest["batches"].update(self._batches)
        manifest["version"] += 1
        return self._store.files.create_text(
            self._store.manifest_path(manifest["version"]), json.dumps(manifest)
        )

    def _plan_write(
        self, table: Table, df: DataFrame, replaced: list[str] | None
    ) -> None:
        """Defer a write that supersedes the ``replaced`` folders. None means dynamic partition overwrite."""
        if table.name in self._writes:
            raise ValueError(
                f"Table '{table.name}' is already changed by this transaction."
            )

        def write_table() -> _Write:
            base_path = f"{self._store.root}/{table.name}"
            folder = f"write=w{uuid.uuid4().hex}"
            df.write.save(
                f"{base_path}/{folder}",
                table.file_format,
                partitionBy=list(table.partition_by),
            )
            added = self._store.files.matching(
                base_path, folder + "/*=*" * len(table.partition_by)
            )
            removed = (
                _filter_by_partitions(self._folders(table), _partition_paths(added))
                if replaced is None
                else replaced
            )
            return _Write(table, df.schema.jsonValue(), added, removed)

        self._writes[table.name] = write_table

    def _folders(self, table: Table) -> list[str]:
        return _manifest_folders(self._start, table.name)

    def _folders_near(self, table: Table, df: DataFrame) -> list[str]:
        folders = self._folders(table)
        if not folders or not table.partition_by:
            return folders
        segments = [
            F.concat(F.lit(f"{column}="), F.col(column).cast("string"))
            for column in table.partition_by
        ]
        return _filter_by_partitions(
            folders,
            {"/".join(row) for row in df.select(*segments).distinct().collect()},
        )

    def _folders_holding(self, table: Table, keys: DataFrame) -> list[str]:
        candidate_folders = self._folders_near(table, keys)
        if not candidate_folders:
            return []
        depth = 1 + len(table.partition_by)
        folder = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -depth - 1), "/", depth
        )
        stored_keys = self._read(table, candidate_folders, keys).select(
            *table.key, folder.alias("folder")
        )
        matched_folders = (
            _null_safe_key_join(stored_keys, keys, table.key, "semi")
            .select("folder")
            .distinct()
        )
        return sorted(unquote(row.folder) for row in matched_folders.collect())

    def _read(
        self, table: Table, folders: list[str], template_df: DataFrame
    ) -> DataFrame:
        entry = self._start["tables"].get(table.name)
        return (
            self._store.load(table, entry["schema"], folders)
            if entry
            else template_df.limit(0)
        )


def _manifest_folders(manifest: dict, table_name: str) -> list[str]:
    return manifest["tables"].get(table_name, {}).get("folders", [])


def _partition_paths(folders: Iterable[str]) -> set[str]:
    """Strip the write ID from each folder to get its partition path, such as "label=ndvi/event_year=2020"."""
    return {unquote(folder.partition("/")[2]) for folder in folders}


def _filter_by_partitions(folders: list[str], partitions: set[str]) -> list[str]:
    return [folder for folder in folders if _partition_paths([folder]) <= partitions]


def _null_safe_key_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.select(
        *(F.col(column).alias(f"other_{column}") for column in join_keys)
    ).distinct()
    return left.join(
        right_keys,
        all_of(F.equal_null(column, f"other_{column}") for column in join_keys),
        how,
    )

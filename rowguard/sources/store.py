"""A Parquet table store with atomic multi-table commits.

Spark cannot overwrite a table while reading it, and an interrupted overwrite loses the data. Each write therefore
goes to a new directory, and a versioned manifest, written last, lists the directories of each table. Readers use the
latest manifest and never see a partial transaction. Nothing is deleted: cleanup of unreferenced directories is left
to the storage retention policy. The store assumes a single writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowguard.session import empty_frame
from rowguard.sources.filesystem import HadoopDirectory


class ConcurrentModificationError(RuntimeError):
    """Raised when another writer committed after this transaction began. The failed transaction's writes stay invisible."""


@dataclass
class Snapshot:
    """The tables and metadata of one store version. Internal paths are relative (`./...`), so the store can be moved."""

    spark: SparkSession
    root: str
    version: int = 0
    schemas: dict[str, dict] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def read(self, table: str) -> DataFrame:
        """Read a table. Raises KeyError if it does not exist."""
        return self._scan(StructType.fromJson(self.schemas[table]), self.folders[table])

    def read_newest(self, table: str, n_parts: int) -> DataFrame:
        """Read the rows from a table's last `n_parts` writes."""
        return self._scan(
            StructType.fromJson(self.schemas[table]), self.folders[table][-n_parts:]
        )

    def locations(self, table: str) -> list[str]:
        """Return a table's data directories, for tools that read the files directly."""
        return [self._located(path) for path in self.folders[table]]

    def _located(self, path: str) -> str:
        return self.root + path[1:] if path.startswith("./") else path

    def _scan(self, schema: StructType, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        return reader.parquet(*map(self._located, paths))


class Store:
    """A directory of versioned tables on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = HadoopDirectory(spark, root).path
        self._manifests = HadoopDirectory(spark, f"{self.root}/manifests")

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot, which provides a consistent view across tables."""
        version = self._latest_version()
        manifest = (
            json.loads(self._manifests.read_text(_manifest_name(version)))
            if version
            else {}
        )
        return Snapshot(self.spark, self.root, version, **manifest)

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(table)

    def begin(self) -> Transaction:
        """Begin a transaction from the latest version."""
        return Transaction(self)

    def ensure(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        txn = self.begin()
        if table not in txn.schemas:
            txn.ensure(table, schema)
            txn.commit()

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous from 1, so no listing is needed."""
        version, step = 0, 1
        while step:
            if self._manifests.exists(_manifest_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _publish(self, snapshot: Snapshot) -> None:
        manifest = {
            "schemas": snapshot.schemas,
            "folders": snapshot.folders,
            "notes": snapshot.notes,
        }
        try:
            self._manifests.write_new_text(
                _manifest_name(snapshot.version + 1), json.dumps(manifest, indent=1)
            )
        except FileExistsError as error:
            raise ConcurrentModificationError(
                f"{self.root} has moved on from version {snapshot.version}"
            ) from error


class Transaction(Snapshot):
    """A pending store version. It reads its own writes; other readers see them only after `commit`."""

    def __init__(self, store: Store):
        super().__init__(**vars(store.snapshot()))
        self._store = store

    def ensure(
        self, table: str, schema: StructType, source_path: str | None = None
    ) -> None:
        """Create a table if it does not exist, either empty or from the Parquet data at `source_path`.

        Source data is referenced rather than copied, which is safe because the store never modifies a file.
        """
        if table not in self.schemas:
            self.schemas[table] = schema.jsonValue()
            self.folders[table] = (
                [HadoopDirectory(self.spark, source_path).path] if source_path else []
            )

    def replace(
        self,
        table: str,
        df: DataFrame,
        unless_empty: bool = False,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Overwrite a table with `df` and read the rows back. With `unless_empty`, empty input leaves it unchanged."""
        path, written_df = self._write(table, df, partition_by)
        if not (unless_empty and written_df.isEmpty()):
            self.schemas[table] = df.schema.jsonValue()
            self.folders[table] = [path]
        return written_df

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append `df` to a table, creating it if needed, and read the new rows back. Existing rows are unchanged."""
        self.ensure(table, df.schema)
        path, written_df = self._write(table, df)
        self.folders[table] = [*self.folders[table], path]
        return written_df

    def compact(
        self, table: str, n_parts: int, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact a table's latest `n_parts` parts into one, applying `merge_fn` to their rows."""
        path, _ = self._write(table, merge_fn(self.read_newest(table, n_parts)))
        self.folders[table] = [*self.folders[table][:-n_parts], path]

    def commit(self) -> None:
        """Atomically make all pending writes visible to readers."""
        self._store._publish(self)
        self.version += 1

    def _write(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> tuple[str, DataFrame]:
        path = f"./{table}/{self.version + 1:06d}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(self._located(path), partitionBy=partition_by)
        return path, self._scan(df.schema, [path])


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"

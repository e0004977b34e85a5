"""Crash-safe, transactional Parquet tables maintained by a job.

A transaction writes new folders and then commits a small numbered JSON manifest that lists the
active folders, together with the job's progress. Readers use the latest manifest, so commits are
atomic and a rerun job knows what it has already processed. Long lists of appends are not repeated
in every manifest: the manifest references the earlier commit that lists them.

A store has a single writer at a time, and nothing is overwritten. A running job can call ``tidy``
to delete its own superseded data; ``unused_folders`` also lists data left by earlier runs.
"""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from copy import deepcopy

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazeline.functions.times import DAY, period_number
from hazeline.session import create_small_df
from hazeline.sources.folders import WHOLE_FOLDER, Folder, OwnedFolder

DAY_COLUMN = "epoch_day"
PART_COLUMN = "part"
MAX_LISTED_APPENDS = 64

# The (table name, folder) pairs created by one ``Store`` instance.
WrittenFolders = list[tuple[str, OwnedFolder]]


def epoch_day(time_column: str = "ts") -> Column:
    """Return the UTC day number used as a table's partition key."""
    return period_number(F.col(time_column), DAY)


def get_day_partitions(rows: DataFrame, time_column: str = "ts") -> list[int]:
    """Return the sorted, distinct day partitions present in ``rows``."""
    return sorted(
        day for (day,) in rows.select(epoch_day(time_column)).distinct().collect()
    )


class Snapshot:
    """A store's tables and its job's ``progress`` as of one commit."""

    def __init__(self, spark: SparkSession, path: str, manifest: dict):
        self.spark = spark
        self.path = path
        self.manifest = manifest

    @property
    def progress(self) -> dict:
        return self.manifest["progress"]

    def has(self, table: str) -> bool:
        return table in self.manifest["tables"]

    def parts(self, table: str) -> list[int]:
        """Return the partition IDs of a partitioned table, such as its day numbers."""
        return (
            sorted(map(int, self.manifest["tables"][table]["parts"]))
            if self.has(table)
            else []
        )

    def read(self, table: str, parts: Iterable[int] | None = None) -> DataFrame:
        """Read a whole table, or only the given partitions."""
        part_paths = self.folders(table)
        selected = part_paths if parts is None else set(map(str, parts))
        paths = [
            f"{self.path}/{path}"
            for part, path in part_paths.items()
            if part in selected
        ]
        schema = StructType.fromJson(self.manifest["tables"][table]["schema"])
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def folders(self, table: str) -> dict[str, str]:
        """Map each partition or append to its folder, following references to earlier commits."""
        entry = self.manifest["tables"][table]
        folders = dict(entry["parts"])
        while "earlier" in entry:
            entry = _read_commit(Folder(self.spark, self.path), entry["earlier"])[
                "tables"
            ][table]
            folders |= entry["parts"]
        return folders

    def stored_and(
        self, table: str, rows: DataFrame, parts: Iterable[int] | None = None
    ) -> DataFrame:
        """Union ``rows`` with the table's stored rows, if the table exists."""
        if not self.has(table):
            return rows
        return self.read(table, parts).select(*rows.columns).union(rows)


class Transaction(Snapshot):
    """An open transaction. It reads its own writes, which others see only after the commit."""

    def __init__(
        self, spark: SparkSession, path: str, manifest: dict, written: WrittenFolders
    ):
        super().__init__(spark, path, manifest)
        self._written = written

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows to a table."""
        folder = self._new_folder(table)
        rows.write.parquet(folder.path)
        self._listing(table, rows)[folder.name] = f"data/{folder.name}"

    def replace(self, table: str, rows: DataFrame) -> None:
        """Replace all rows of a table."""
        self.drop(table)
        self.append(table, rows)

    def replace_days(
        self, table: str, rows: DataFrame, time_column: str = "ts"
    ) -> None:
        """Replace the day partitions present in ``rows``, leaving all others untouched."""
        self.replace_parts(table, rows, epoch_day(time_column), DAY_COLUMN)

    def replace_parts(
        self,
        table: str,
        rows: DataFrame,
        partition_id: Column,
        column_name: str = PART_COLUMN,
    ) -> None:
        """Replace the partitions present in ``rows``; ``column_name`` is the partition column."""
        folder = self._new_folder(table)
        keyed_df = rows.withColumn(column_name, partition_id).hint(
            "rebalance", column_name
        )
        keyed_df.write.partitionBy(column_name).parquet(folder.path)
        self._listing(table, rows).update(
            {
                entry.partition("=")[2]: f"data/{folder.name}/{entry}"
                for entry in folder.names()
            }
        )

    def drop(self, table: str) -> None:
        """Remove a table from the manifest."""
        self.manifest["tables"].pop(table, None)

    def drop_parts(self, table: str, parts: Iterable[int]) -> None:
        """Remove the given partitions from the manifest, ignoring any that do not exist."""
        for part in set(parts).intersection(self.parts(table)):
            del self.manifest["tables"][table]["parts"][str(part)]

    def _new_folder(self, table: str) -> OwnedFolder:
        folder = OwnedFolder(self.spark, f"{self.path}/data", table)
        self._written.append((table, folder))
        return folder

    def _listing(self, table: str, rows: DataFrame) -> dict:
        new_entry = {"schema": rows.schema.jsonValue(), "parts": {}}
        return self.manifest["tables"].setdefault(table, new_entry)["parts"]


class Store:
    """A folder of tables that are updated together atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._commits = self.folder / "commits"
        self._written: WrittenFolders = []
        self._newest = 0

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot. The full commit log is listed only once."""
        if not self._newest and (names := self._commits.names()):
            self._newest = int(names[-1].removesuffix(".json"))
        while (self._commits / _commit_file_name(self._newest + 1)).exists():
            self._newest += 1
        return Snapshot(
            self.spark, self.folder.path, _read_commit(self.folder, self._newest)
        )

    def read(self, table: str, ddl: str) -> DataFrame:
        """Read the ``ddl`` columns from the latest snapshot; empty if the table does not exist."""
        snapshot = self.snapshot()
        empty_df = create_small_df(self.spark, [], ddl)
        return (
            snapshot.read(table).select(*empty_df.columns)
            if snapshot.has(table)
            else empty_df
        )

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Commit all writes in the ``with`` block atomically, or none if it fails."""
        base_manifest = _compact_manifest(self.snapshot().manifest)
        txn = Transaction(
            self.spark, self.folder.path, deepcopy(base_manifest), self._written
        )
        yield txn
        if txn.manifest != base_manifest:
            txn.manifest["number"] += 1
            file_name = _commit_file_name(txn.manifest["number"])
            self._commits.publish_text(file_name, json.dumps(txn.manifest))

    def tidy(self) -> None:
        """Delete unreferenced data written by this instance. Call only between transactions.

        Tables whose manifest entry references earlier commits are append-only and are skipped.
        """
        tables = self.snapshot().manifest["tables"]
        referenced = _get_referenced_entries(
            entry["parts"] for entry in tables.values()
        )
        owned = [
            (name, folder)
            for name, folder in self._written
            if "earlier" not in tables.get(name, {})
        ]
        for _, folder in owned:
            for entry in _get_unreferenced_entries(folder, referenced.get(folder.name)):
                folder.remove(entry)
        self._written[:] = [
            (table, folder) for table, folder in owned if folder.name in referenced
        ]

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted data folders. Call only between transactions."""
        snapshot = self.snapshot()
        data_dir = self.folder / "data"
        referenced = _get_referenced_entries(
            map(snapshot.folders, snapshot.manifest["tables"])
        )
        return [
            f"{data_dir.path}/{name}/{entry}".removesuffix(f"/{WHOLE_FOLDER}")
            for name in data_dir.names()
            for entry in _get_unreferenced_entries(
                data_dir / name, referenced.get(name)
            )
        ]


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"


def _read_commit(store_dir: Folder, version: int) -> dict:
    if not version:
        return {"number": 0, "tables": {}, "progress": {}}
    return json.loads((store_dir / "commits").read_text(_commit_file_name(version)))


def _compact_manifest(manifest: dict) -> dict:
    """Replace each long list of appends in a committed manifest with a reference to that commit."""

    def compact_entry(entry: dict) -> dict:
        num_appends = sum(
            path == f"data/{part}" for part, path in entry["parts"].items()
        )
        reference = {"parts": {}, "earlier": manifest["number"]}
        return entry | reference if num_appends >= MAX_LISTED_APPENDS else entry

    tables = {
        table: compact_entry(entry) for table, entry in manifest["tables"].items()
    }
    return manifest | {"tables": tables}


def _get_referenced_entries(listings: Iterable[dict[str, str]]) -> dict[str, set[str]]:
    """Map each referenced data folder to its referenced entries."""
    referenced = {}
    for listing in listings:
        for path in listing.values():
            name, _, entry = path.removeprefix("data/").partition("/")
            referenced.setdefault(name, set()).add(entry or WHOLE_FOLDER)
    return referenced


def _get_unreferenced_entries(folder: Folder, referenced: set[str] | None) -> list[str]:
    if referenced is None:
        return [WHOLE_FOLDER]
    return (
        []
        if WHOLE_FOLDER in referenced
        else [entry for entry in folder.names() if entry not in referenced]
    )

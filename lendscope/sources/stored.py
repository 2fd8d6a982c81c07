"""Parquet tables with atomic writes, backed by a commit log.

Overwriting in place deletes the old files first, so a failed job would leave a partial table.
Instead, each write goes to a new folder and is followed by a small commit file that lists the
table's folders::

    <table>/v000001-3fa1c2d4/state_key=QB/part-....parquet
    <table>/_commits/000001.json

Readers use the latest commit, so they never see a partial write. Files are never deleted.
Concurrent writers to the same table are not supported.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendscope.operators.joins import join_null_safe
from lendscope.sources.folders import Folder, escape_glob
from lendscope.workspace import with_settings

# Folders below this size are compacted. It is also the approximate target file size.
COMPACT_BYTES = 128 * 2**20

# By default a task sorts all its rows by partition before writing, and uncompressed rows are many
# times larger than their files. Instead, keep up to this many concurrent writers per task, which
# buffer only compressed row groups. Beyond this limit, Spark falls back to sorting the rest.
OPEN_FILES = 128
ROW_GROUP_BYTES = 16 * 2**20

Notes = Mapping[str, Any]
Partitions = Mapping[str, Column]


class StoredTable:
    """A snapshot of the table at ``path``, as of its latest commit.

    Writes accept ``notes``, JSON metadata committed atomically with the rows, and
    ``partitions``, partition expressions that are not added to the table's schema.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._root = Folder(spark, path)
        commits = self._root.find("_commits/*.json")
        self._commit = (
            json.loads(
                self._root.read_text(max(commits, key=lambda name: (len(name), name)))
            )
            if commits
            else {"version": 0, "folders": [], "notes": {}}
        )

    @property
    def exists(self) -> bool:
        """Whether any write has been committed."""
        return self._commit["version"] > 0

    @property
    def notes(self) -> Notes:
        """The metadata of the latest commit."""
        return self._commit["notes"]

    def is_made_from(self, inputs: Notes) -> bool:
        """Return whether the table exists and its latest commit records these ``inputs``."""
        return self.exists and self.notes.get("inputs") == inputs

    def folders(self, **partition: str) -> list[str]:
        """List the table's Parquet data folders, optionally filtered by partition."""
        filters = {f"{name}={value}" for name, value in partition.items()}
        return [
            name for name in self._commit["folders"] if filters <= set(name.split("/"))
        ]

    def read(self, **partition: str) -> DataFrame:
        """Read the table, optionally pruned to the given partition."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been written to {self._root.path}.")
        return self._open(
            self.folders(**partition), StructType.fromJson(self._commit["schema"])
        )

    def replace(
        self,
        df: DataFrame,
        partitions: Partitions | None = None,
        notes: Notes | None = None,
        counted: bool = False,
    ) -> None:
        """Overwrite the table with ``df``.

        If ``counted`` is set, add the ``row_count`` of the written files to the commit metadata.
        """
        folders = self._write(df, partitions)
        stats = {"row_count": self._open(folders, df.schema).count()} if counted else {}
        self._publish(df, folders, {**(notes or {}), **stats})

    def append(
        self,
        df: DataFrame,
        partitions: Partitions | None = None,
        notes: Notes | None = None,
    ) -> None:
        """Append the rows of ``df`` to the table."""
        self._publish(df, self._commit["folders"] + self._write(df, partitions), notes)

    def replace_partitions(
        self, df: DataFrame, partitions: Partitions, notes: Notes | None = None
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        new_folders = self._write(df, partitions)
        latest = {
            name.partition("/")[2]: name
            for name in self._commit["folders"] + new_folders
        }
        self._publish(df, list(latest.values()), notes)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], notes: Notes | None = None
    ) -> None:
        """Upsert rows by key. This rewrites the whole table, so it is best for summary tables."""
        if self.exists:
            df = df.unionByName(
                join_null_safe(self.read(), df.select(*keys), keys, "left_anti")
            )
        self.replace(df, notes=notes)

    def compact(self, partitions: Partitions | None = None) -> None:
        """Compact small folders, leaving large folders, rows and commit metadata unchanged."""
        sizes = {name: self._root.size(name) for name in self.folders()}
        small = {name: size for name, size in sizes.items() if size < COMPACT_BYTES}
        if len(small) < 2:
            return
        df = self._open(list(small), StructType.fromJson(self._commit["schema"]))
        compacted = self._write(
            df.coalesce(sum(small.values()) // COMPACT_BYTES + 1), partitions
        )
        self._publish(
            df, [name for name in sizes if name not in small] + compacted, self.notes
        )

    def _open(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        paths = (escape_glob(f"{self._root.path}/{name}") for name in folders)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, df: DataFrame, partitions: Partitions | None) -> list[str]:
        folder = f"v{self._commit['version'] + 1:06d}-{uuid.uuid4().hex[:8]}"
        path = f"{self._root.path}/{folder}"
        if not partitions:
            df.write.parquet(path)
            return [folder]
        writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES)}
        with with_settings(df.withColumns(dict(partitions)), writer_conf) as output_df:
            writer = output_df.write.option("parquet.block.size", ROW_GROUP_BYTES)
            writer.partitionBy(*partitions).parquet(path)
        return self._root.find(
            "/".join([folder, *(f"{name}=*" for name in partitions)])
        )

    def _publish(self, df: DataFrame, folders: list[str], notes: Notes | None) -> None:
        commit = {
            "version": self._commit["version"] + 1,
            "folders": folders,
            "schema": df.schema.jsonValue(),
            "notes": dict(notes or {}),
        }
        self._root.create_text(
            f"_commits/{commit['version']:06d}.json", json.dumps(commit)
        )
        self._commit = commit

"""Versioned Parquet tables that let long-running jobs commit incrementally and resume after an interruption."""

import json
import uuid
from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyframe.session import run_concurrently
from tallyframe.storage import resolve_hadoop_path


class VersionedTables:
    """A set of tables committed atomically as numbered versions by a single writer.

    Each commit attempt writes to its own directories, `<table>/<version>-<attempt>`, and becomes visible only
    once a matching marker exists in `_commits`. An interruption at any point therefore leaves the previous
    version intact. Data is never overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._files, self._markers = resolve_hadoop_path(spark, f"{folder}/_commits")
        marker_statuses = self._files.globStatus(self._marker_path("[0-9]*")) or []
        self._commits = sorted(status.getPath().getName() for status in marker_statuses)
        self._latest = (
            self._read_marker(self._commits[-1])
            if self._commits
            else {"schemas": {}, "note": None}
        )

    @property
    def next_version(self) -> int:
        """The lowest version that can still be committed; 0 if there are no commits."""
        return int(self._commits[-1].partition("-")[0]) + 1 if self._commits else 0

    @property
    def note(self) -> Any:
        """The small JSON metadata value stored with the latest commit, if any."""
        return self._latest["note"]

    def current(self, table: str) -> DataFrame | None:
        """Read the latest version of a snapshot table, or return None if there are no commits."""
        return self._read(table, self._commits[-1:])

    def appended(self, table: str) -> DataFrame | None:
        """Read all committed rows of an append-only table, or return None if there are no commits."""
        return self._read(table, self._appended_parts(table))

    def compact(self, table: str, max_parts: int = 1) -> None:
        """Compact an append-only table into a single part if it has more than `max_parts` parts.

        Subsequent reads skip the superseded parts, which can then be deleted.
        """
        if len(self._appended_parts(table)) > max_parts:
            part_name = f"{self._commits[-1]}-{uuid.uuid4().hex}"
            self.appended(table).write.parquet(self._part(table, part_name))
            self._write_marker(f"compacted.{table}.{part_name}", {})

    def _appended_parts(self, table: str) -> list[str]:
        marker_statuses = (
            self._files.globStatus(self._marker_path(f"compacted.{table}.*")) or []
        )
        # A compacted part is named after the last commit it includes, so it sorts between that commit and the next.
        latest_compacted = sorted(
            status.getPath().getName().rpartition(".")[2] for status in marker_statuses
        )[-1:]
        return latest_compacted + [
            commit for commit in self._commits if [commit] > latest_compacted
        ]

    def commit(
        self,
        tables: Mapping[str, DataFrame],
        *,
        note: Any = None,
        version: int | None = None,
    ) -> None:
        """Commit the tables and `note` metadata as the next version, or as a later `version` if specified."""
        version = self.next_version if version is None else version
        if version < self.next_version:
            raise ValueError(f"{self._folder} is already past version {version}.")
        commit_id = f"{version:012d}-{uuid.uuid4().hex}"
        writes = {
            table: partial(df.write.parquet, self._part(table, commit_id))
            for table, df in tables.items()
        }
        run_concurrently(self._spark, writes)
        marker = {
            "schemas": {table: df.schema.jsonValue() for table, df in tables.items()},
            "note": note,
        }
        self._write_marker(commit_id, marker)
        self._commits.append(commit_id)
        self._latest = marker

    def _part(self, table: str, commit: str) -> str:
        return f"{self._folder}/{table}/{commit}"

    def _marker_path(self, name: str) -> Any:
        return self._markers.suffix(f"/{name}")

    def _read(self, table: str, commits: list[str]) -> DataFrame | None:
        if not commits:
            return None
        schema = StructType.fromJson(self._latest["schemas"][table])
        return self._spark.read.schema(schema).parquet(
            *(self._part(table, commit) for commit in commits)
        )

    def _read_marker(self, name: str) -> dict:
        stream = self._files.open(self._marker_path(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _write_marker(self, name: str, marker: dict) -> None:
        pending_path = self._marker_path(f"pending-{name}")
        stream = self._files.create(pending_path, False)
        try:
            stream.write(json.dumps(marker).encode())
        finally:
            stream.close()
        if not self._files.rename(pending_path, self._marker_path(name)):
            raise OSError(f"Could not commit {name} in {self._folder}.")

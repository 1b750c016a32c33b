"""Mutable Parquet tables with atomic commits, which stay consistent if a job fails mid-write.

Each change is written to a new folder and then committed with an empty marker file. Readers only
see committed folders, and nothing is ever overwritten. A table supports one writer at a time.

Compaction is tiered: every eight changes are merged into one folder, every eight of those into one,
and so on. After n changes a table has O(log n) folders, and each row has been rewritten at most
log n times.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelscope.operators.buckets import (
    BUCKET_COLUMN,
    hash_bucket,
    build_bucket_filter,
    sort_by_bucket,
)
from funnelscope.operators.skew import salted_join
from funnelscope.sinks.markers import MarkerStore

_COMMIT_NAME_PATTERN = re.compile(
    r"\d{12}-(whole|change|merge)-([\w.-]*)-[0-9a-f]{8}", re.ASCII
)
_MERGED_AT_ONCE = 8

_log = logging.getLogger(__name__)


class _Commit(NamedTuple):
    name: str
    kind: str
    label: str


def read_current_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a `VersionedTable` or `KeyedTable` given only its path."""
    folders = VersionedTable(spark, path, schema="").folders()
    if not folders:
        raise FileNotFoundError(f"no table has been committed under {path}")
    stored = spark.read.option("basePath", path).parquet(*folders)
    stored = stored.drop(
        "commit", *(name for name in stored.columns if name.startswith("_"))
    )
    keys = MarkerStore(spark, f"{path}/_keys").names()
    return (
        KeyedTable(spark, path, stored.schema.toDDL(), keys).read() if keys else stored
    )


class VersionedTable:
    """A snapshot of a table as of when it was opened, plus any writes made through this instance.

    Each change has a label, such as a micro-batch ID. Labels act as idempotency keys: a change
    whose label is already committed is not applied again. With `bucket`, files are sorted by that
    expression, so reads can be pruned to specific buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        bucket: Column | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._partition_by = list(partition_by)
        self._bucket = bucket
        self._markers = MarkerStore(spark, f"{path}/_commits")
        matches = filter(
            None, map(_COMMIT_NAME_PATTERN.fullmatch, self._markers.names())
        )
        self._commits = [_Commit(match[0], *match.groups()) for match in matches]

    @property
    def columns(self) -> list[str]:
        return self._schema.names

    def exists(self) -> bool:
        return bool(self._commits)

    def has(self, label: str) -> bool:
        return any(commit.label == label for commit in self._commits)

    def last_label(self) -> str | None:
        return next(
            (commit.label for commit in reversed(self._commits) if commit.label), None
        )

    def folders(self, before: str | None = None) -> list[str]:
        """Return the table's active folders, either now or before the commit labelled `before`."""
        return [folder for folder, _ in self._tiers(before)]

    def read(
        self,
        before: str | None = None,
        *,
        buckets: Column | None = None,
        with_commit: bool = False,
    ) -> DataFrame:
        """Read the rows in `folders`, optionally filtered by a `BUCKET_COLUMN` predicate, `buckets`.

        `with_commit` adds a `commit` column, which sorts in write order.
        """
        rows = self._scan(self.folders(before))
        if buckets is not None:
            rows = rows.filter(buckets | F.col(BUCKET_COLUMN).isNull())
        return (
            rows.select(*self.columns, "commit")
            if with_commit
            else rows.select(self.columns)
        )

    def append(
        self,
        rows: DataFrame,
        label: str,
        thin: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append rows, compacting folders as needed. `thin` may drop rows during compaction."""
        if not self.has(label):
            self._merge(thin)
            self._commit(rows, "change", label)

    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Replace the table's contents with `rows`, which may be derived from the table itself."""
        self._commit(rows, "whole", label)

    def _tiers(self, before: str | None = None) -> list[tuple[str, int]]:
        """Return the active folders, oldest first, each with its compaction level."""
        tiers = []
        for commit in takewhile(lambda commit: commit.label != before, self._commits):
            level = tiers[-1][1] + 1 if commit.kind == "merge" else 0
            n_replaced = {"whole": len(tiers), "merge": _MERGED_AT_ONCE, "change": 0}[
                commit.kind
            ]
            tiers[len(tiers) - n_replaced :] = [
                (f"{self._path}/commit={commit.name}", level)
            ]
        return tiers

    def _merge(self, thin: Callable[[DataFrame], DataFrame] | None) -> None:
        while True:
            candidates = dict(self._tiers()[-_MERGED_AT_ONCE:])
            if len(candidates) < _MERGED_AT_ONCE or len(set(candidates.values())) > 1:
                return
            rows = self._scan(list(candidates))
            rows = thin(rows) if thin else rows.hint("rebalance", *self._partition_by)
            self._commit(rows, "merge", "")

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = (
            StructType(list(self._schema))
            .add(BUCKET_COLUMN, "integer")
            .add("commit", "string")
        )
        reader = self._spark.read.schema(schema)
        return (reader.option("basePath", self._path) if folders else reader).parquet(
            *folders
        )

    def _commit(self, rows: DataFrame, kind: str, label: str) -> None:
        name = f"{len(self._commits):012d}-{kind}-{label}-{uuid.uuid4().hex[:8]}"
        if not _COMMIT_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a label is made of letters, digits, '.', '_' and '-': {label!r}"
            )
        rows = rows.select(self.columns).to(self._schema)
        if self._bucket is not None:
            rows = sort_by_bucket(rows, self._bucket)
        rows.write.partitionBy(*self._partition_by).parquet(
            f"{self._path}/commit={name}"
        )
        self._markers.add(name)
        self._commits.append(_Commit(name, kind, label))
        _log.info("committed %s to %s", name, self._path)


class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Reads return the latest row per key, and compaction drops older versions. Rows are bucketed by
    the first key column.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        storage_schema = f"{schema}, _deleted boolean"
        self._versions = VersionedTable(
            spark, path, storage_schema, bucket=hash_bucket(keys[0])
        )
        self._keys = list(keys)
        self._key_markers = MarkerStore(spark, f"{path}/_keys")

    def exists(self) -> bool:
        return self._versions.exists()

    def has(self, label: str) -> bool:
        return self._versions.has(label)

    def read(
        self, before: str | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the rows as they were before the upsert labelled `before`.

        `matching` holds distinct values of the leading key columns. If given, only matching rows
        are returned, and only their buckets are scanned.
        """
        if matching is None or not self._versions.folders(before):
            rows = self._versions.read(before, with_commit=True)
        else:
            bucket_filter = build_bucket_filter(matching, self._keys[0])
            candidates = self._versions.read(
                before, buckets=bucket_filter, with_commit=True
            )
            join_keys = matching.columns
            last_key = self._keys[-1]
            rows = salted_join(
                candidates, matching, join_keys, "left_semi", spread_by=last_key
            )
        if len(self._versions.folders(before)) > 1:
            rows = self._latest(rows)
        return rows.filter(~F.col("_deleted")).select(self._versions.columns[:-1])

    def upsert(
        self, rows: DataFrame, label: str, replacing: DataFrame | None = None
    ) -> None:
        """Upsert at most one row per key. Keys in `replacing` but not in `rows` are deleted."""
        if not self.exists():
            for key in self._keys:
                self._key_markers.add(key)
        changes = rows.withColumn("_deleted", F.lit(False))
        if replacing is not None:
            tombstones = replacing.select(*self._keys, F.lit(True).alias("_deleted"))
            combined = changes.unionByName(tombstones, allowMissingColumns=True)
            changes = self._first_per_key(combined, F.asc("_deleted"))
        self._versions.append(changes, label, thin=self._latest)

    def _latest(self, rows: DataFrame) -> DataFrame:
        return self._first_per_key(rows, F.desc("commit"))

    def _first_per_key(self, rows: DataFrame, order: Column) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*self._keys).orderBy(order))
        return rows.withColumn("_place", row_number).filter(F.col("_place") == 1)

"""Stored table copies that are kept in sync with their source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.session import materialize, temporary_steps
from funnelscope.sinks.tables import VersionedTable

_SOURCE_HASH_COLUMN = "_source_hash"


class WorkingCopy:
    """An editable copy of a table. Edits to a row persist until that row changes in the source."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str) -> None:
        self._table = VersionedTable(
            spark, path, f"{schema}, {_SOURCE_HASH_COLUMN} bigint"
        )
        self._key = key

    def exists(self) -> bool:
        return self._table.exists()

    def read(self) -> DataFrame:
        return self._table.read().drop(_SOURCE_HASH_COLUMN)

    def following(self, source: DataFrame) -> DataFrame:
        """Return one row per source row: the stored row, or the source row if new or changed.

        An extra column holds the source row's hash. Include it when passing rows to `replace`.
        """
        null_flags = [F.isnull(name) for name in source.columns]
        hashed = source.withColumn(
            _SOURCE_HASH_COLUMN, F.xxhash64(*source.columns, *null_flags)
        )
        if not self._table.exists():
            return hashed
        join_keys = [self._key, _SOURCE_HASH_COLUMN]
        row_struct = F.struct(*hashed.columns)
        stored = self._table.read().select(*join_keys, row_struct.alias("stored"))
        joined = hashed.join(stored, join_keys, "left")
        return joined.select(F.coalesce("stored", row_struct).alias("row")).select(
            "row.*"
        )

    def replace(self, df: DataFrame) -> None:
        self._table.replace(df)


class MirrorTable:
    """An exact replica of a table, synced from periodic full snapshots, with a change log.

    The log is written first and then applied to the table, so a crash in between loses no data.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str) -> None:
        log_schema = f"read_no int, action string, before struct<{schema}>, after struct<{schema}>"
        self.table = VersionedTable(spark, f"{path}/table", schema)
        self.log = VersionedTable(spark, f"{path}/log", log_schema)
        self._key = key

    def apply(self, snapshot: DataFrame, read_no: int | None = None) -> None:
        """Log the diff between a full snapshot and the table, then update the table to match.

        Without `read_no`, a snapshot that contains changes gets the next sequence number. With it,
        the snapshot is skipped as already applied unless `read_no` exceeds the last one logged.
        """
        self._catch_up()
        last_read_no = int(self.log.last_label() or 0)
        current_read_no = last_read_no + 1 if read_no is None else read_no
        if current_read_no <= last_read_no:
            return
        row_struct = F.struct(*self.table.columns)
        before = F.col("before")
        after = F.col("after")
        action = F.when(before.isNull(), "inserted").when(after.isNull(), "deleted")
        stored = self.table.read().select(self._key, row_struct.alias("before"))
        diff = (
            stored.join(
                snapshot.select(self._key, row_struct.alias("after")), self._key, "full"
            )
            .filter(~before.eqNullSafe(after))
            .withColumns(
                {
                    "read_no": F.lit(current_read_no),
                    "action": action.otherwise("updated"),
                }
            )
        )
        with temporary_steps(snapshot.sparkSession):
            changes = materialize(diff)
            if not changes.isEmpty():
                self.log.append(changes, str(current_read_no))
        self._catch_up()

    def changes(self) -> DataFrame:
        """Return the change log: `read_no`, the key, `action`, and the `before` and `after` rows."""
        key = F.coalesce(F.col("before")[self._key], F.col("after")[self._key])
        return self.log.read().select(
            "read_no", key.alias(self._key), "action", "before", "after"
        )

    def _catch_up(self) -> None:
        label = self.log.last_label()
        if label and not self.table.has(label):
            changes = self.changes().filter(F.col("read_no") == int(label))
            unchanged = self.table.read().join(changes, self._key, "left_anti")
            upserts = changes.filter(F.col("after").isNotNull()).select("after.*")
            self.table.replace(unchanged.unionByName(upserts), label)

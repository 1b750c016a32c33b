"""Helpers for running Structured Streaming queries with `foreachBatch`."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from funnelscope.session import materialize, temporary_steps
from funnelscope.sinks.tables import KeyedTable

FILES_PER_BATCH = 1_000

# State is unbounded without a watermark, so keep it on disk in RocksDB and checkpoint changelogs.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# By default, Spark runs one listing task per file in a batch. Each task sends the driver a result
# that is many times larger than the file's metadata entry.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_query_start_lock = Lock()


def deduplicate_stream(df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream by key, keeping the first row seen across all micro-batches.

    Streaming `dropDuplicates` has no map-side combine, so a heavily duplicated row would skew the
    shuffle toward one task. To avoid this, each Arrow batch is deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(keys)


def run_stream(
    df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    output_dir: str,
    poll_seconds: int | None,
) -> None:
    """Call `process_batch` on each micro-batch, with a label that identifies the batch's writes.

    The batch is materialized first, so it can be read repeatedly, with adaptive query execution
    and without accessing the state store again. After a restart, the unfinished batch is replayed
    with the same label.
    """

    def on_batch(batch_df: DataFrame, batch_label: str) -> None:
        with temporary_steps(df.sparkSession):
            process_batch(materialize(batch_df, reader=df.sparkSession), batch_label)

    _run_foreach_batch(df, on_batch, output_dir, poll_seconds)


def upsert_stream(
    df: DataFrame, table: KeyedTable, output_dir: str, poll_seconds: int | None
) -> None:
    """Keep a table in sync with a streaming aggregate by upserting the changed groups."""

    def on_batch(updates_df: DataFrame, batch_label: str) -> None:
        if table.has(batch_label):
            # Already written, but the state store only commits once the batch has been consumed.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.upsert(updates_df, batch_label)

    _run_foreach_batch(df, on_batch, output_dir, poll_seconds)


def _run_foreach_batch(
    df: DataFrame,
    on_batch: Callable[[DataFrame, str], None],
    output_dir: str,
    poll_seconds: int | None,
) -> None:
    """Run a `foreachBatch` query until it terminates.

    The checkpoint is stored in `output_dir` next to the tables, because their batch labels are
    only valid for that checkpoint.
    """
    writer = df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: on_batch(batch_df, f"batch-{batch_id}")
    )
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    spark = df.sparkSession
    with _with_default_conf(
        spark, {_LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)}
    ):
        with _query_start_lock, _with_default_conf(spark, _STATE_STORE_CONF):
            query = writer.start(checkpointLocation=f"{output_dir}/checkpoint")
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the given settings, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

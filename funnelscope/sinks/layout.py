"""Write the edit log and deals table in the storage layout described in `sources.layout`."""

from __future__ import annotations

import math
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.functions.dates import truncate_to_day
from funnelscope.operators.skew import SAMPLES_PER_SLICE, probe, max_sample_size
from funnelscope.sinks.markers import MarkerStore
from funnelscope.sources.layout import (
    BUCKET_COUNT,
    DELIVERY,
    FILE_ID_COLUMNS,
    FLOODED,
    FLOODED_DEALS,
    SAMPLE,
    WarehouseLayout,
    find_hot_deals,
)
from funnelscope.sources.schemas import conform_to_schema

EDITS_PER_BUCKET = 20_000_000

# Spark's limit on the number of buckets per table.
_MAX_BUCKETS = 100_000
_ROW_GROUPS_PER_FILE = 64
_MIN_ROWS_PER_ROW_GROUP = 200


def compute_bucket_count(n_edits: int, n_cores: int) -> int:
    """Return a bucket count that uses all cores and keeps each bucket small enough for one task."""
    return min(max(n_cores, math.ceil(n_edits / EDITS_PER_BUCKET)), _MAX_BUCKETS)


def write_layout(layout: WarehouseLayout, history: DataFrame, deals: DataFrame) -> None:
    """Write both tables and the skew sample. Redelivered rows are not deduplicated."""
    rows_per_group = history.count() // (layout.n_buckets * _ROW_GROUPS_PER_FILE)
    options = {
        "parquet.block.row.count.limit": max(rows_per_group, _MIN_ROWS_PER_ROW_GROUP)
    }
    hot_deal_ids = find_hot_deals(history)
    dated_edits = _with_edit_date(history)
    is_hot_deal = F.col("opportunity_id").isin(hot_deal_ids)

    hot_edits = _range_partition_by_day(dated_edits.filter(is_hot_deal))
    hot_edits.write.options(**options).parquet(f"{layout.log_folder}/{FLOODED}")
    layout.ordinary_edits.write(dated_edits.filter(~is_hot_deal), **options)
    layout.deal_table.write(deals)
    hot_deals_table = pa.table({"opportunity_id": pa.array(hot_deal_ids, pa.string())})
    layout.spark.createDataFrame(hot_deals_table).write.parquet(
        f"{layout.log_folder}/{FLOODED_DEALS}"
    )
    _write_sample(layout, layout.edits())
    for table_path in (layout.deal_table.path, layout.log_folder):
        MarkerStore(layout.spark, f"{table_path}/{BUCKET_COUNT}").add(
            str(layout.n_buckets)
        )


def append_delivery(layout: WarehouseLayout, edits: DataFrame) -> DataFrame:
    """Append edits as a new part of the log, with its own sample, and return the stored rows."""
    part = f"{DELIVERY}-{uuid.uuid4().hex}"
    dated_edits = _with_edit_date(conform_to_schema(edits, "field_history"))
    _range_partition_by_day(dated_edits).write.parquet(f"{layout.log_folder}/{part}")
    _write_sample(layout, layout.edits(part))
    return layout.edits(part)


def _with_edit_date(edits: DataFrame) -> DataFrame:
    """Add `edit_date`: Parquet row group and page skipping works on dates, not `timestamp_ntz`."""
    return edits.withColumn("edit_date", truncate_to_day("edit_ts"))


def _range_partition_by_day(dated_edits: DataFrame) -> DataFrame:
    """Range-partition by day, with tiebreakers that split a hot day or duplicates of one edit."""
    return dated_edits.orderBy("edit_date", "event_seq", F.spark_partition_id())


def _write_sample(layout: WarehouseLayout, stored_edits: DataFrame) -> None:
    """Write a bounded sample of stored edits, excluding deals with too few samples to be split."""
    fraction = min(1.0, max_sample_size(stored_edits) / max(stored_edits.count(), 1))
    sample = probe(stored_edits.select("*", *FILE_ID_COLUMNS)).withColumn(
        "priority", F.rand() * fraction
    )
    with_counts = sample.withColumn(
        "n", F.count("*").over(Window.partitionBy("opportunity_id"))
    )
    frequent_deal_samples = with_counts.filter(F.col("n") >= SAMPLES_PER_SLICE).drop(
        "n"
    )
    frequent_deal_samples.write.parquet(
        f"{layout.log_folder}/{SAMPLE}/{uuid.uuid4().hex}"
    )

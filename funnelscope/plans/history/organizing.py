"""One-time bucketing and sorting of a warehouse to reduce scans and shuffles in later jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns
from funnelscope.functions.dates import truncate_to_month
from funnelscope.session import list_file_names, resolve_output_dir, path_exists
from funnelscope.sinks.layout import append_delivery, compute_bucket_count, write_layout
from funnelscope.sources.layout import WarehouseLayout
from funnelscope.sources.schemas import SCHEMAS
from funnelscope.sources.warehouse import Warehouse


def organize_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    n_buckets: int | None = None,
) -> DataFrame:
    """Copy the warehouse to a new folder, with the edit log sorted by day and bucketed by deal.

    All jobs return the same results on the copy. Time-range filters skip row groups outside the
    range, per-deal joins, aggregations and sorts need no shuffle, and skewed deals are identified
    from stored statistics. Returns the written log's row and deal counts per month, for
    reconciliation with the source.
    """
    warehouse = Warehouse(spark, source)
    target = resolve_output_dir(spark, target)
    if list_file_names(spark, target):
        raise FileExistsError(f"{target} is not empty; name a new folder")
    for name in sorted(SCHEMAS.keys() - {"field_history", "opportunities"}):
        if path_exists(spark, f"{warehouse.folder}/{name}.parquet"):
            warehouse.table(name).write.parquet(f"{target}/{name}.parquet")
    if n_buckets is None:
        n_buckets = compute_bucket_count(
            warehouse.history.count(), spark.sparkContext.defaultParallelism
        )
    write_layout(
        WarehouseLayout(spark, target, n_buckets), warehouse.history, warehouse.deals
    )
    return _count_by_month(Warehouse(spark, target).history)


def deliver_edits(spark: SparkSession, source: str, *, edits: str) -> DataFrame:
    """Append a Parquet table of new edits to an organized warehouse; return their monthly counts.

    The edits are sorted and sampled like the rest of the log, but jobs must shuffle them into its
    buckets until the warehouse is reorganized. Edits appended twice are treated like any other
    duplicate delivery.
    """
    if (layout := Warehouse(spark, source).layout) is None:
        raise ValueError(
            f"{source} is not organized; put the files into its field_history.parquet"
        )
    return _count_by_month(append_delivery(layout, spark.read.parquet(edits)))


def _count_by_month(edits: DataFrame) -> DataFrame:
    by_month = edits.groupBy(truncate_to_month("edit_ts").alias("edit_month"))
    return by_month.agg(
        *alias_columns(n_rows=F.count("*"), n_deals=F.count_distinct("opportunity_id"))
    )

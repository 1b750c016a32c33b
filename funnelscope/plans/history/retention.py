"""Edit log retention: archive old fiscal years to limit the size of the live log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelscope.plans.defaults import FISCAL_YEARS
from funnelscope.session import resolve_output_dir
from funnelscope.sinks.archive import ArchivedLog
from funnelscope.sources.warehouse import Warehouse


def archive_old_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    first_fiscal_year: int = FISCAL_YEARS[0],
    archive: str | None = None,
    live: str | None = None,
) -> DataFrame:
    """Load the source's edits into an archive of old fiscal years and a live log; return the latter.

    The live log carries forward the latest archived edit per deal and field, so reports on the
    retained years do not change. The paths default to `archived_history` and `live_history` under
    `target`. To run jobs on the live log, set `live` to a warehouse's `field_history.parquet`.
    """
    archived_log = open_archived_log(
        spark, resolve_output_dir(spark, target), archive, live
    )
    archived_log.retain(first_fiscal_year, Warehouse(spark, source).history)
    return archived_log.live.read()


def open_archived_log(
    spark: SparkSession,
    target: str,
    archive: str | None = None,
    live: str | None = None,
) -> ArchivedLog:
    """Open the archive and live stores used by `archive_old_history` for direct reads or writes."""
    archive = archive or f"{target}/archived_history"
    live = live or f"{target}/live_history"
    return ArchivedLog(spark, archive, live)

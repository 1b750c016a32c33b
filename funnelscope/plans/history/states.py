"""Point-in-time snapshots of the deal table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns
from funnelscope.functions.dates import subtract_months
from funnelscope.operators.states import state_columns_as_of
from funnelscope.plans.defaults import AS_OF
from funnelscope.plans.scopes import deals_as_of
from funnelscope.session import resolve_output_dir
from funnelscope.sinks.files import overwrite_snapshot_partitions
from funnelscope.sources.warehouse import Warehouse

QUARTER_STARTS = tuple(
    subtract_months(AS_OF, 3 * quarters_ago) for quarters_ago in reversed(range(13))
)


def deal_table_as_of(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    dates: Sequence[date] = QUARTER_STARTS,
) -> DataFrame:
    """Rebuild each deal's stage, owner, amount and expected close date at the start of each date.

    A field takes the new value of its latest edit up to that time, falling back to the old value
    of its first edit. The output is partitioned by `as_of`; a rerun overwrites only the partitions
    for `dates`.
    """
    warehouse = Warehouse(spark, source)
    state_cols = alias_columns(**state_columns_as_of(F.col("as_of"), warehouse.funnel))
    snapshots = deals_as_of(warehouse, dates).select(
        "as_of", "opportunity_id", *state_cols
    )
    table = overwrite_snapshot_partitions(
        snapshots, f"{resolve_output_dir(spark, target)}/deals_as_of", dates, "as_of"
    )
    return table.filter(F.col("as_of").isin(list(dates)))

"""Store rates together with the exact sets of deals in their numerators and denominators.

Deal IDs are strings, so each deal is first assigned a permanent integer surrogate key. A snapshot's
rows hold its metrics and two bitmaps of those keys per bucket, and are overwritten together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns
from funnelscope.funnel import Funnel
from funnelscope.operators import bitmaps
from funnelscope.operators.cohorts import RATE_COLUMNS, with_conversion_rate
from funnelscope.operators.periods import Anchors
from funnelscope.operators.tallies import aggregate_with_all_keys, build_key_grid
from funnelscope.session import materialize, temporary_steps
from funnelscope.sinks.files import overwrite_snapshot_partitions
from funnelscope.sinks.tables import VersionedTable

_RATE_KEY_COLUMNS = ["to_date", "stage"]


class RateIdSetStore:
    """A store of two tables in one folder: `sets`, partitioned by `to_date`, and `deal_numbers`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._path = spark, f"{folder}/sets"
        self._numbers = VersionedTable(
            spark, f"{folder}/deal_numbers", "opportunity_id string, number bigint"
        )

    def replace(self, intervals: DataFrame, funnel: Funnel, anchors: Anchors) -> None:
        """Overwrite the snapshots for `anchors` and keep all other dates.

        `intervals` comes from `make_intervals_disjoint`. An empty cohort is stored as a single row
        with null bitmaps.
        """
        with temporary_steps(self._spark):
            intervals = materialize(intervals)
            self._number_new_deals(intervals)
            id_sets = materialize(
                _intervals_to_bitmaps(
                    intervals.join(self._numbers.read(), "opportunity_id")
                )
            )
            counts = aggregate_with_all_keys(
                build_key_grid(
                    self._spark, anchor=range(anchors.count), ordinal=funnel.rated
                ),
                id_sets,
                numerator=bitmaps.set_size("converted"),
                denominator=bitmaps.set_size("cohort"),
            )
            rates = with_conversion_rate(counts, funnel)
            snapshots = (
                id_sets.join(F.broadcast(rates), ["anchor", "ordinal"])
                .unionByName(
                    rates.filter(F.col("denominator") == 0), allowMissingColumns=True
                )
                .withColumn("to_date", anchors.date_of("anchor"))
                .select(
                    *_RATE_KEY_COLUMNS, *RATE_COLUMNS, "bucket", "cohort", "converted"
                )
            )
            overwrite_snapshot_partitions(
                snapshots.hint("rebalance", "to_date"), self._path
            )

    def rates(self) -> DataFrame:
        """Return the rate metrics for every stored `to_date` and `stage`."""
        return self._sets().select(*_RATE_KEY_COLUMNS, *RATE_COLUMNS).distinct()

    def members(self) -> DataFrame:
        """Return every `opportunity_id` in each denominator, with its `converted` flag.

        Filters on `to_date` or `stage` are pushed down, so other sets are not read.
        """
        id_sets = self._sets().select(
            *_RATE_KEY_COLUMNS, "bucket", "cohort", "converted"
        )
        members_df = bitmaps.members(id_sets, "cohort", "converted").join(
            self._numbers.read(), "number"
        )
        return members_df.select(*_RATE_KEY_COLUMNS, "opportunity_id", "converted")

    def changes(self, anchors: Anchors) -> DataFrame:
        """Return deals whose `state` at an anchor differs from `previous_state` at the prior one.

        A state is `out`, `unconverted` or `converted`. All deals are `out` before the first anchor.
        """
        join_keys = [*_RATE_KEY_COLUMNS, "bucket"]
        current = (
            self._sets()
            .filter(anchors.include("to_date"))
            .select(*join_keys, "cohort", "converted")
        )
        previous = (
            current.filter(F.col("to_date") < anchors.last)
            .withColumn("to_date", F.date_add("to_date", anchors.step_days))
            .withColumnsRenamed({"cohort": "was_in", "converted": "was_converted"})
        )
        column_pairs = ("cohort", "was_in"), ("converted", "was_converted")
        changed = bitmaps.diff_bitmaps(
            current.join(previous, join_keys, "full"), column_pairs
        )
        states = alias_columns(
            previous_state=_membership_status("was_in", "was_converted"),
            state=_membership_status("cohort", "converted"),
        )
        return changed.join(self._numbers.read(), "number").select(
            *_RATE_KEY_COLUMNS, "opportunity_id", *states
        )

    def _sets(self) -> DataFrame:
        return self._spark.read.parquet(self._path)

    def _number_new_deals(self, df: DataFrame) -> None:
        """Assign surrogate keys to new deals.

        Keys are consecutive within a partition. Gaps between partitions take no bitmap space.
        """
        existing = self._numbers.read()
        next_number = (existing.agg(F.max("number")).first()[0] or 0) + 1
        new_deals = (
            df.select("opportunity_id")
            .distinct()
            .join(existing, "opportunity_id", "left_anti")
        )
        numbered = materialize(
            new_deals.withColumn(
                "number", F.monotonically_increasing_id() + next_number
            )
        )
        if not numbered.isEmpty():
            self._numbers.append(numbered, f"from-{next_number}")


def _intervals_to_bitmaps(intervals: DataFrame) -> DataFrame:
    """Aggregate intervals into bitmaps per stage, bucket and anchor.

    Intervals are repartitioned before being exploded by anchor to keep the shuffle small.
    """
    bitmap_aggs = alias_columns(
        cohort=bitmaps.bitmap_agg("number"),
        converted=bitmaps.bitmap_agg(
            "number", where=F.col("anchor") >= F.col("converts")
        ),
    )
    return (
        intervals.select("*", bitmaps.bitmap_bucket("number"))
        .repartition("ordinal", "bucket")
        .withColumn("anchor", F.explode(F.sequence("joins", F.col("expires") - 1)))
        .groupBy("ordinal", "bucket", "anchor")
        .agg(*bitmap_aggs)
    )


def _membership_status(in_cohort: str, converted: str) -> Column:
    member_status = F.when(F.col(converted), "converted").otherwise("unconverted")
    return F.when(F.col(in_cohort), member_status).otherwise("out")

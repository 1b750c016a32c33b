"""Backfill trailing-year rates for many anchor dates at the cost of computing one.

Joining each edit to every window that contains it would multiply the row count by 53 for weekly
anchors and by 365 for daily ones. Since an edit applies to a contiguous interval of anchors, three
anchor indexes describe it instead: when it adds its deal to the cohort, when it converts the deal,
and when it expires from the window. The intervals are made disjoint per deal and stage, and a
running sum of the deltas at their endpoints gives the counts for every anchor.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from datetime import timedelta
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.functions.columns import ColumnLike, alias_columns, record, total
from funnelscope.functions.dates import days_between, ceil_to_day
from funnelscope.funnel import Funnel
from funnelscope.operators.moves import explode_stage_touches
from funnelscope.operators.periods import Anchors, RateWindow


def with_anchor_range(
    edits: DataFrame, anchors: Anchors, visible_ts: ColumnLike = "edit_ts"
) -> DataFrame:
    """Filter to the edits within any anchor's window and add three anchor index columns.

    An edit is in the windows from `seen` (inclusive) to `expires` (exclusive), and is old enough
    for the cohort from `admitted` onward. It is not visible to anchors before `visible_ts`.
    """
    span = anchors.span
    windows = [RateWindow.trailing(anchor) for anchor in anchors.dates]
    days = [
        span.start + timedelta(days=n)
        for n in range((anchors.last - span.start).days + 1)
    ]

    def lookup_by_edit_day(anchor_indexes: Iterable[int]) -> Column:
        lookup_array = F.expr(f"array({', '.join(map(str, anchor_indexes))})")
        return F.get(lookup_array, days_between(F.lit(span.start), "edit_ts"))

    first_eligible = lookup_by_edit_day(
        bisect_left(windows, day, key=attrgetter("cohort_end")) for day in days
    )
    first_expired = lookup_by_edit_day(
        bisect_right(windows, day, key=attrgetter("start")) for day in days
    )
    first_visible = anchors.number_from(ceil_to_day(visible_ts))
    return edits.filter(span.holds("edit_ts")).withColumns(
        {
            "seen": first_visible,
            "admitted": F.greatest(first_visible, first_eligible),
            "expires": first_expired,
        }
    )


def build_touch_intervals(
    moves: DataFrame,
    funnel: Funnel,
    anchors: Anchors,
    by: Sequence[str] = (),
    visible_ts: ColumnLike = "edit_ts",
) -> DataFrame:
    """Return the earliest `joins` and `converts` anchors per deal, stage and `expires`.

    A deal has at most one row per stage and anchor, regardless of how many edits it has.
    """
    conversion_anchor = F.when(F.col("advances"), F.col("seen")).otherwise(
        anchors.count
    )
    touches = explode_stage_touches(
        with_anchor_range(moves, anchors, visible_ts), funnel.rated
    )
    return merge_intervals(
        touches.withColumns(
            {"joins": F.col("admitted"), "converts": conversion_anchor}
        ),
        by,
    )


def merge_intervals(intervals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge touch intervals that expire together, such as stored ones and those from new edits."""
    return intervals.groupBy(*by, "opportunity_id", "ordinal", "expires").agg(
        *alias_columns(joins=F.min("joins"), converts=F.min("converts"))
    )


def make_intervals_disjoint(intervals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return non-overlapping cohort intervals, from `joins` to `expires`, per deal and stage.

    Each interval takes the earliest `joins` and `converts` among itself and those expiring later,
    clipped to start no earlier than the previous interval's expiry, so no deal is double-counted.
    """
    expiry_desc_window = Window.partitionBy("opportunity_id", "ordinal", *by).orderBy(
        F.desc("expires")
    )
    previous_expiry = F.lead("expires", default=0).over(expiry_desc_window)

    def clip_start(column: str) -> Column:
        return F.least(
            F.greatest(F.min(column).over(expiry_desc_window), previous_expiry),
            "expires",
        )

    clipped = intervals.withColumns(
        {"joins": clip_start("joins"), "converts": clip_start("converts")}
    )
    return clipped.filter(F.col("joins") < F.col("expires"))


def compute_count_deltas(intervals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert intervals to `numerator` and `denominator` deltas by stage and `anchor`."""
    deltas = F.array(
        record(anchor="joins", numerator=F.lit(0), denominator=F.lit(1)),
        record(
            anchor=F.greatest("joins", "converts"),
            numerator=F.lit(1),
            denominator=F.lit(0),
        ),
        record(anchor="expires", numerator=F.lit(-1), denominator=F.lit(-1)),
    )
    return make_intervals_disjoint(intervals, by).select(
        *by, "ordinal", F.inline(deltas)
    )


def accumulate_counts_by_anchor(
    deltas: DataFrame,
    anchors: Anchors,
    by: Sequence[str] = (),
    always: DataFrame | None = None,
) -> DataFrame:
    """Sum deltas into a running `numerator` and `denominator` per group, stage and `to_date`.

    A group's rows start at its first delta. The keys in `always` get a row at every anchor.
    """
    keys = [*by, "ordinal"]
    if always is not None:
        seed_rows = always.withColumn("anchor", F.lit(0))
        deltas = deltas.unionByName(seed_rows, allowMissingColumns=True)
    anchor_window = Window.partitionBy(*keys).orderBy("anchor")
    running_cols = alias_columns(
        numerator=F.sum("numerator").over(anchor_window),
        denominator=F.sum("denominator").over(anchor_window),
        until=F.lead("anchor", default=anchors.count).over(anchor_window) - 1,
    )
    return (
        deltas.filter(F.col("anchor") < anchors.count)
        .groupBy(*keys, "anchor")
        .agg(
            *alias_columns(
                numerator=total("numerator"), denominator=total("denominator")
            )
        )
        .select(*keys, "anchor", *running_cols)
        .withColumn("anchor", F.explode(F.sequence("anchor", "until")))
        .withColumn("to_date", anchors.date_of("anchor"))
        .drop("until")
    )

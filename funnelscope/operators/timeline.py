"""Skew-resistant window operations over each deal's ordered edits.

A window partitioned by deal would sort the largest deal in a single task. Instead, that deal is
range-partitioned: a few of its edits are chosen as *split points* (`_cuts`), and the window runs
over the *slices* between them. Each split point is replicated into both adjacent slices, so every
edit finds its neighbour in its own slice and the log is shuffled once. Deals without skew have no
split points and form a single slice.

Split points are sample quantiles, so slices stay balanced even when many edits share a timestamp.
A heavily redelivered edit becomes a split point, and its duplicates are dropped before the shuffle.
Sampling takes a pass over the edits unless the caller provides `sample`, a bounded subset of
`edits` such as a stored sample. The choice of sample does not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.functions.columns import record
from funnelscope.operators.skew import SAMPLES_PER_SLICE, probe

EDIT_ORDER = ("edit_ts", "event_seq")

_DEAL_KEY = "opportunity_id"
_OPENS, _INSIDE, _CLOSES = -1, 0, 1


def with_previous_values(
    edits: DataFrame,
    columns: Sequence[str] = (),
    order: Sequence[str] = EDIT_ORDER,
    deals: DataFrame | None = None,
    *,
    carried_in: DataFrame | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add `previous_<column>` from the deal's preceding edit, for each of `order` and `columns`.

    The `order` columns must be non-null and identify an edit; rows are deduplicated on them within
    each deal. `deals` is left-joined in the same step to avoid shuffling the edits again.
    `carried_in` holds a few rows per deal that represent edits excluded from the input. They serve
    only as predecessors, and the first `order` column must be enough to position them.
    """
    slices = _SlicedEdits(edits, order, sample)
    if carried_in is not None:
        slices.carry_in(carried_in)
    lag_columns = {
        f"previous_{c}": F.lag(c).over(slices.window) for c in (*order, *columns)
    }
    is_duplicate = F.lit(True)
    for name in order:
        is_duplicate &= F.col(name).eqNullSafe(F.col(f"previous_{name}"))
    lagged = slices.rows.withColumns(lag_columns).filter(
        ~is_duplicate & (F.col("_edge") != _OPENS)
    )
    if deals is not None:
        lagged = lagged.join(slices.once_per_slice(deals), slices.key, "left")
    return lagged.drop("_slice", "_edge")


def deduplicate_edits(
    edits: DataFrame, deals: DataFrame | None = None, *, sample: DataFrame | None = None
) -> DataFrame:
    """Drop redelivered duplicates and left-join `deals` in a single shuffle."""
    deduplicated = with_previous_values(edits, deals=deals, sample=sample)
    return deduplicated.drop(*(f"previous_{name}" for name in EDIT_ORDER))


def build_validity_intervals(
    edits: DataFrame,
    deals: DataFrame,
    current_value_col: str,
    *,
    numbered: bool = False,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Convert the edits of one field into validity intervals (SCD Type 2).

    Each row of `deals` with n distinct edits gets n + 1 intervals, with `value`, `valid_from`,
    `valid_to` and `next_value`. The first interval has a null start and holds the first edit's old
    value, or `current_value_col` if the field was never edited. The last has a null end.
    `numbered` adds `span_no`, at the cost of a second pass over the deals that were split.
    """
    slices = _SlicedEdits(
        edits.select(_DEAL_KEY, *EDIT_ORDER, "old_value", "new_value"),
        EDIT_ORDER,
        sample,
    )
    edits_with_next = slices.rows.withColumns(
        {
            "_rank": F.dense_rank().over(slices.window),
            "_next_seq": F.lead("event_seq").over(slices.window),
            "_next_ts": F.lead("edit_ts").over(slices.window),
            "_next_value": F.lead("new_value").over(slices.window),
        }
    ).filter(~F.col("event_seq").eqNullSafe(F.col("_next_seq")))

    is_unedited = F.col("_rank").isNull()
    before_edit = record(
        _place=F.lit(0),
        value=F.when(is_unedited, F.col(current_value_col)).otherwise(
            F.col("old_value")
        ),
        valid_from=F.lit(None).cast("timestamp_ntz"),
        valid_to="edit_ts",
        next_value="new_value",
    )
    after_edit = record(
        _place="_rank",
        value="new_value",
        valid_from="edit_ts",
        valid_to="_next_ts",
        next_value="_next_value",
    )
    is_first = is_unedited | ((F.col("_slice") == 0) & (F.col("_rank") == 1))
    interval_pair = F.array(
        F.when(is_first, before_edit), F.when(F.col("_edge") != _CLOSES, after_edit)
    )
    intervals = (
        slices.once_per_slice(deals)
        .join(edits_with_next, slices.key, "left")
        .select(*deals.columns, "_slice", F.inline(interval_pair))
        .filter(F.col("_place").isNotNull())
    )
    if numbered:
        intervals = intervals.join(
            F.broadcast(slices.edits_before()), [_DEAL_KEY, "_slice"], "left"
        )
        intervals = intervals.withColumn(
            "span_no", F.coalesce("_before", F.lit(0)) + F.col("_place") + 1
        )
    return intervals.drop("_slice", "_place", "_before")


class _SlicedEdits:
    """Edits tagged with `_slice` (slice index within the deal) and `_edge` (boundary marker).

    If no deal is split, `key` is the deal id alone, so edits bucketed by deal need no shuffle.
    """

    def __init__(
        self, edits: DataFrame, order: Sequence[str], sample: DataFrame | None
    ) -> None:
        self._order = list(order)
        self._pick_cuts(
            probe(edits) if sample is None else sample.select(edits.columns)
        )
        self.key, self.rows = [_DEAL_KEY], self._between_cuts(edits)
        if self._most_cuts:
            self.key, self.rows = [_DEAL_KEY, "_slice"], self.rows.unionByName(
                self._at_cuts()
            )
        self.window = Window.partitionBy(self.key).orderBy(*order)

    def carry_in(self, rows: DataFrame) -> None:
        """Add rows that serve only as predecessors in their slice. Missing columns are set to null."""
        missing_fields = (
            self.rows.schema[name] for name in self._order if name not in rows.columns
        )
        padded = rows.select(
            "*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in missing_fields)
        )
        predecessors = self._between_cuts(padded).withColumn("_edge", F.lit(_OPENS))
        self.rows = self.rows.unionByName(predecessors, allowMissingColumns=True)

    def once_per_slice(self, deals: DataFrame) -> DataFrame:
        """Replicate each deal's rows per slice, so joining them does not reshuffle the edits."""
        if not self._most_cuts:
            return deals
        slice_ids = F.sequence(F.lit(0), F.coalesce("_n_cuts", F.lit(0)))
        split_counts = F.broadcast(self._cuts.select(_DEAL_KEY, "_n_cuts"))
        deals_with_counts = deals.join(split_counts, _DEAL_KEY, "left")
        return deals_with_counts.select(
            *deals.columns, F.explode(slice_ids).alias("_slice")
        )

    def edits_before(self) -> DataFrame:
        """For each slice of a split deal, count the distinct edits that precede its first row."""
        preceding_slices = (
            Window.partitionBy(_DEAL_KEY)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            self.rows.join(
                F.broadcast(self._cuts.select(_DEAL_KEY)), _DEAL_KEY, "left_semi"
            )
            .filter(F.col("_edge") != _CLOSES)
            .groupBy(_DEAL_KEY, "_slice")
            .agg(F.count_distinct(*self._order).alias("n_edits"))
            .select(
                _DEAL_KEY,
                "_slice",
                F.sum("n_edits").over(preceding_slices).alias("_before"),
            )
        )

    def _pick_cuts(self, sample: DataFrame) -> None:
        """Collect the split points into a local table, so all tasks and retries see the same ones.

        The sample is bounded, which also bounds the collected lists and the broadcast table.
        """
        value_cols = [
            name for name in sample.columns if name not in (_DEAL_KEY, *self._order)
        ]
        sorted_edits = F.sort_array(F.collect_list(F.struct(*self._order, *value_cols)))
        quantiles = F.filter(
            sorted_edits, lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0
        )
        split_points = (
            sample.groupBy(_DEAL_KEY)
            .agg(F.array_distinct(quantiles).alias("_cuts"))
            .withColumn("_n_cuts", F.size("_cuts"))
            .filter(F.col("_n_cuts") > 0)
        )
        arrow_table = split_points.toArrow()
        self._most_cuts = max(arrow_table["_n_cuts"].to_pylist(), default=0)
        self._cuts = sample.sparkSession.createDataFrame(
            arrow_table, split_points.schema
        )

    def _between_cuts(self, edits: DataFrame) -> DataFrame:
        """Assign edits to slices by binary search over the split points, which are excluded."""
        if not self._most_cuts:
            return edits.withColumns({"_slice": F.lit(0), "_edge": F.lit(_INSIDE)})
        split_keys = F.transform(
            "_cuts", lambda point: record(**{c: point[c] for c in self._order})
        )
        split_points = F.broadcast(
            self._cuts.select(_DEAL_KEY, split_keys.alias("_cuts"))
        )
        sort_key = F.struct(*self._order)
        slice_id = F.col("_passed")
        rows = edits.join(split_points, _DEAL_KEY, "left").withColumn(
            "_passed", F.lit(0)
        )
        for bit in reversed(range(self._most_cuts.bit_length())):
            is_after_split = F.get("_cuts", slice_id + (2**bit - 1)) < sort_key
            rows = rows.withColumn(
                "_passed", slice_id + F.when(is_after_split, 2**bit).otherwise(0)
            )
        # Drop split points with explode(), because a filter would be pushed down into each search step.
        is_split_point = F.get("_cuts", slice_id).eqNullSafe(sort_key)
        assigned_slice = F.explode(F.when(~is_split_point, F.array(slice_id))).alias(
            "_slice"
        )
        return rows.select(
            *edits.columns, assigned_slice, F.lit(_INSIDE).alias("_edge")
        )

    def _at_cuts(self) -> DataFrame:
        """Emit each split point twice: as the end of one slice and the start of the next."""
        boundaries = F.array(
            record(_slice="_number", _edge=F.lit(_CLOSES)),
            record(_slice=F.col("_number") + 1, _edge=F.lit(_OPENS)),
        )
        indexed_points = self._cuts.select(
            _DEAL_KEY, F.posexplode("_cuts").alias("_number", "_cut")
        )
        return indexed_points.select(_DEAL_KEY, "_cut.*", F.inline(boundaries))

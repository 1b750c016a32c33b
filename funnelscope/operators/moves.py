"""Convert edits into moves (stage transitions) through the funnel.

Stage names are encoded as ordinals before any shuffle. Ordinals are smaller, and detecting a
forward move becomes a simple comparison.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.columns import is_in, record
from funnelscope.funnel import Funnel
from funnelscope.operators.cleaning import scrub_staff_names
from funnelscope.operators.extract import STAGE_FIELD, filter_by_field
from funnelscope.operators.tallies import build_key_grid


def with_stage_ordinals(
    edits: DataFrame, funnel: Funnel, staff_names: Sequence[str] = ()
) -> DataFrame:
    """Add `old_ordinal` and `new_ordinal`, which are null where the value is not a known stage."""
    return scrub_staff_names(edits, staff_names).withColumns(
        {
            "old_ordinal": funnel.ordinal_of("old_value"),
            "new_ordinal": funnel.ordinal_of("new_value"),
        }
    )


def get_stage_moves(history: DataFrame, funnel: Funnel) -> DataFrame:
    """Return the edits to the stage field, with old and new stage ordinals."""
    return with_stage_ordinals(filter_by_field(history, STAGE_FIELD), funnel)


def get_stage_entries(
    history: DataFrame, funnel: Funnel, *extra_cols: str
) -> DataFrame:
    """Return the edits where a deal enters a funnel stage, with that stage's `ordinal`."""
    return (
        filter_by_field(history, STAGE_FIELD)
        .filter(is_in("new_value", funnel.spellings))
        .select(
            "opportunity_id",
            "edit_ts",
            "event_seq",
            funnel.ordinal_of("new_value").alias("ordinal"),
            *extra_cols,
        )
    )


def arrival() -> Column:
    """Return a stage entry as a struct that sorts in edit order, for use with `min` and `max`."""
    return F.struct("edit_ts", "event_seq", "ordinal")


def max_reached_ordinal() -> Column:
    """Return an aggregate for the highest ordinal entered, excluding lost stages."""
    return F.max(F.when(F.col("ordinal") >= 0, F.col("ordinal")))


def stages_advanced() -> Column:
    """Return the number of stages a move advances, or null unless it starts after the first stage."""
    return F.when(
        F.col("old_ordinal") >= 1, F.col("new_ordinal") - F.col("old_ordinal")
    )


def explode_stage_touches(moves: DataFrame, ordinals: Sequence[int]) -> DataFrame:
    """Explode moves into exit and entry rows for `ordinals`. `advances` flags forward exits."""
    stage_exit = record(
        side=F.lit("left"),
        ordinal="old_ordinal",
        advances=F.coalesce(F.col("new_ordinal") > F.col("old_ordinal"), F.lit(False)),
    )
    stage_entry = record(
        side=F.lit("entered"), ordinal="new_ordinal", advances=F.lit(False)
    )
    touches = moves.select("*", F.inline(F.array(stage_exit, stage_entry)))
    return touches.filter(F.col("ordinal").isin(list(ordinals)))


def build_forward_pairs(spark: SparkSession, funnel: Funnel) -> DataFrame:
    """Pair the first stage with the second, and each rated stage with every later stage."""
    old_ordinal = F.col("old_ordinal")
    max_ordinal = F.when(old_ordinal == 0, 1).otherwise(funnel.won)
    return build_key_grid(spark, old_ordinal=funnel.open).withColumn(
        "new_ordinal", F.explode(F.sequence(old_ordinal + 1, max_ordinal))
    )


def fill_skipped_stages(moves: DataFrame, *, keep_skips: bool = True) -> DataFrame:
    """Expand each move that skips stages into the single-stage moves it implies.

    Original moves have `step` 0. Synthetic moves are numbered from 1 and inherit all other columns
    except the two ordinals. Deals often start beyond the first stage, so a move out of that stage
    is never treated as a skip.
    """
    is_skip = stages_advanced() > 1
    first_step = F.lit(0) if keep_skips else F.when(is_skip, 1).otherwise(0)
    steps = F.sequence(first_step, F.when(is_skip, stages_advanced()).otherwise(0))
    is_synthetic = F.col("step") > 0
    target_ordinal = F.col("old_ordinal") + F.col("step")
    return moves.withColumn("step", F.explode(steps)).withColumns(
        {
            "old_ordinal": F.when(is_synthetic, target_ordinal - 1).otherwise(
                F.col("old_ordinal")
            ),
            "new_ordinal": F.when(is_synthetic, target_ordinal).otherwise(
                F.col("new_ordinal")
            ),
        }
    )


def expand_skipped_stages(
    cleaned_edits: DataFrame,
    funnel: Funnel,
    *,
    keep_skips: bool = True,
    leave_null: Sequence[str] = (),
) -> DataFrame:
    """Apply `fill_skipped_stages` to cleaned history.

    Synthetic rows get their own stage names and a `days_in_stage` of 0. They inherit the original
    move's other columns, except those in `leave_null`, which are set to null.
    """
    is_synthetic = F.col("step") > 0
    synthetic_values = {
        "event": F.lit("skipped"),
        "field_event": F.lit("stage_skipped"),
        "old_value": funnel.name_of("old_ordinal"),
        "new_value": funnel.name_of("new_ordinal"),
        "days_in_stage": F.lit(0),
        **dict.fromkeys(leave_null),
    }
    columns = {
        name: F.when(is_synthetic, value).otherwise(
            F.col(name) if name in cleaned_edits.columns else None
        )
        for name, value in synthetic_values.items()
    }
    filled = fill_skipped_stages(
        with_stage_ordinals(cleaned_edits, funnel), keep_skips=keep_skips
    )
    return filled.withColumns(columns).drop("old_ordinal", "new_ordinal", "transition")

"""Clean the edit log. All transformations are row-level and use exact string matching."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from funnelscope.functions.columns import is_in, alias_columns, total
from funnelscope.functions.dates import truncate_to_day
from funnelscope.functions.parsing import HEADER_SEPARATOR_CHARS
from funnelscope.funnel import Funnel
from funnelscope.operators.extract import STAFF_FIELD

MISSING_STAGE = "Created"

# Field events that mark a deal's creation. Plain `created` has always been excluded.
CREATION_FIELDS = ("Created by lead convert", "Created.", "opportunityCreatedFromLead")

_VALUE_COLUMNS = ["old_value", "new_value"]


def normalize_headers(df: DataFrame) -> DataFrame:
    """Remove spaces and slashes from column names, raising ValueError if any then collide."""
    names = [
        name.translate(str.maketrans("", "", HEADER_SEPARATOR_CHARS))
        for name in df.columns
    ]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"several columns would be named {', '.join(duplicates)}")
    return df.toDF(*names)


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null or empty value, such as a report footer, from an all-string table."""
    for name in df.columns:
        df = df.filter(F.col(f"`{name}`") != "")
    return df


def drop_staff_edits(edits: DataFrame) -> DataFrame:
    """Drop edits that record who sourced a deal. Rows with a null `field_event` are kept."""
    return edits.filter(~F.col("field_event").eqNullSafe(STAFF_FIELD))


def scrub_staff_names(
    edits: DataFrame, staff_names: Sequence[str], *, each_side: bool = False
) -> DataFrame:
    """Set `old_value` to null when either the old or the new value is a staff name.

    Such an edit is not a stage transition, so it must not count as a stage exit. With
    `each_side`, only the values that are staff names are set to null.
    """
    old_is_staff, new_is_staff = (is_in(name, staff_names) for name in _VALUE_COLUMNS)
    if each_side:
        null_conditions = {"old_value": old_is_staff, "new_value": new_is_staff}
    else:
        null_conditions = {"old_value": old_is_staff | new_is_staff}
    scrubbed = {
        name: F.when(condition, None).otherwise(F.col(name))
        for name, condition in null_conditions.items()
    }
    return edits.withColumns(scrubbed)


def fill_missing_stage(edits: DataFrame) -> DataFrame:
    return edits.fillna(MISSING_STAGE, _VALUE_COLUMNS)


def rename_legacy_stages(edits: DataFrame, funnel: Funnel) -> DataFrame:
    return edits.withColumns(
        {name: funnel.current_name(name) for name in _VALUE_COLUMNS}
    )


def classify_events(
    edits: DataFrame, creation: Sequence[str] = CREATION_FIELDS
) -> DataFrame:
    """Add an `event` column set to `opp_created` or `stage_change`."""
    is_creation = is_in("field_event", creation)
    return edits.withColumn(
        "event", F.when(is_creation, "opp_created").otherwise("stage_change")
    )


def with_calendar(edits: DataFrame) -> DataFrame:
    """Add `modified_date`, `edit_year` and `edit_month`, derived from `edit_ts`."""
    edit_date = truncate_to_day("edit_ts")
    return edits.withColumns(
        {
            "modified_date": edit_date,
            "edit_year": F.year(edit_date),
            "edit_month": F.month(edit_date),
        }
    )


def with_transition(edits: DataFrame) -> DataFrame:
    """Add `transition`, a struct of the old and new values for grouping and filtering."""
    return edits.withColumn("transition", F.struct(*_VALUE_COLUMNS))


def clean_values(
    edits: DataFrame,
    funnel: Funnel,
    staff_names: Sequence[str],
    metrics: Observation | None = None,
) -> DataFrame:
    """Scrub staff names, fill nulls with `Created` and rename legacy stages.

    The first action on the result populates `metrics` with `n_edits` and the number of values each
    step changed: `n_scrubbed`, `n_filled` and `n_renamed`. This needs no extra pass over the data.
    """
    steps = {
        "n_scrubbed": lambda df: scrub_staff_names(df, staff_names),
        "n_filled": fill_missing_stage,
        "n_renamed": lambda df: rename_legacy_stages(df, funnel),
    }
    if metrics is None:
        return reduce(lambda df, step: step(df), steps.values(), edits)

    previous_values = {f"_{name}": F.col(name) for name in _VALUE_COLUMNS}
    n_changed = sum(
        (~F.col(name).eqNullSafe(F.col(f"_{name}"))).cast("int")
        for name in _VALUE_COLUMNS
    )
    for name, step in steps.items():
        edits = step(edits.withColumns(previous_values)).withColumn(
            f"_{name}", n_changed
        )
    totals = alias_columns(
        n_edits=F.count("*"), **{name: total(f"_{name}") for name in steps}
    )
    return edits.observe(metrics, *totals).drop(
        *previous_values, *(f"_{name}" for name in steps)
    )


def clean_history(
    edits: DataFrame,
    funnel: Funnel,
    staff_names: Sequence[str],
    metrics: Observation | None = None,
) -> DataFrame:
    """Run the full cleaning pipeline, preserving all rows and any extra columns."""
    return (
        clean_values(edits, funnel, staff_names, metrics)
        .transform(classify_events)
        .transform(with_calendar)
        .transform(with_transition)
    )

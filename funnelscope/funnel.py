"""Sales funnel stage definitions, with stage lookups as column expressions.

A funnel has only a few stages, so every lookup is a literal map. This keeps lookups inside
generated code and avoids a join in each job.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

from funnelscope.functions.columns import ColumnLike, as_column, lookup

OPEN, WON, LOST = "open", "won", "lost"

# The two lost stages that some reports show side by side.
CLOSED_DEFERRED = "Closed Deferred"
CLOSED_LOST = "Closed Lost"


@dataclass(frozen=True)
class Stage:
    """A funnel stage. `label` names its published rate, and `former_name` is a legacy alias."""

    name: str
    ordinal: int
    status: str
    probability: int
    label: str = ""
    former_name: str | None = None


@dataclass(frozen=True)
class Funnel:
    """Open stages numbered from 0, then one won stage. Lost stages have negative ordinals."""

    stages: tuple[Stage, ...]

    def __post_init__(self) -> None:
        stages = tuple(sorted(self.stages, key=lambda stage: stage.ordinal))
        object.__setattr__(self, "stages", stages)
        n_lost, n_open = len(self.lost), len(self.open)
        expected = list(
            enumerate([LOST] * n_lost + [OPEN] * n_open + [WON], start=-n_lost)
        )
        if (
            n_open < 2
            or [(stage.ordinal, stage.status) for stage in stages] != expected
        ):
            raise ValueError(
                "a funnel needs two or more open stages numbered from 0, then one won stage, "
                "and lost stages numbered down from -1"
            )
        if len(self.spellings) != sum(len(_get_stage_names(stage)) for stage in stages):
            raise ValueError("two stages share a name")

    @property
    def ordinals(self) -> list[int]:
        return [stage.ordinal for stage in self.stages]

    @property
    def open(self) -> list[int]:
        return [stage.ordinal for stage in self.stages if stage.status == OPEN]

    @property
    def rated(self) -> list[int]:
        """Ordinals of the stages that have a conversion rate: all open stages except the first."""
        return self.open[1:]

    @property
    def lost(self) -> list[int]:
        return [stage.ordinal for stage in self.stages if stage.status == LOST]

    @property
    def won(self) -> int:
        return self.stages[-1].ordinal

    @cached_property
    def spellings(self) -> dict[str, Stage]:
        """Mapping from every current and former stage name to its stage."""
        return {
            name: stage for stage in self.stages for name in _get_stage_names(stage)
        }

    def stage(self, name: str) -> Stage:
        if name not in self.spellings:
            raise ValueError(f"the funnel has no stage {name!r}")
        return self.spellings[name]

    def ordinal_of(self, stage_name: ColumnLike) -> Column:
        """Return the ordinal for a current or former stage name, or null if it is unknown."""
        return lookup(
            {name: stage.ordinal for name, stage in self.spellings.items()}, stage_name
        )

    def current_name(self, stage_name: ColumnLike) -> Column:
        """Normalize former stage names to current ones, leaving other values unchanged."""
        aliases = {name: s.name for name, s in self.spellings.items() if name != s.name}
        return (
            F.coalesce(lookup(aliases, stage_name), stage_name)
            if aliases
            else as_column(stage_name)
        )

    def name_of(self, ordinal: ColumnLike) -> Column:
        return lookup({stage.ordinal: stage.name for stage in self.stages}, ordinal)

    def label_of(self, ordinal: ColumnLike) -> Column:
        return lookup({stage.ordinal: stage.label for stage in self.stages}, ordinal)

    def status_of(self, ordinal: ColumnLike) -> Column:
        return lookup({stage.ordinal: stage.status for stage in self.stages}, ordinal)

    def probability_of(self, ordinal: ColumnLike) -> Column:
        return lookup(
            {stage.ordinal: stage.probability for stage in self.stages}, ordinal
        )

    def is_open(self, ordinal: ColumnLike) -> Column:
        return as_column(ordinal).between(0, self.won - 1)

    def is_rated(self, ordinal: ColumnLike) -> Column:
        return as_column(ordinal).between(1, self.won - 1)

    def is_lost(self, ordinal: ColumnLike) -> Column:
        return as_column(ordinal) < 0

    def is_won(self, ordinal: ColumnLike) -> Column:
        return as_column(ordinal) == self.won


def _get_stage_names(stage: Stage) -> list[str]:
    return list(dict.fromkeys([stage.name, stage.former_name or stage.name]))


# Stage names as they appear in the CRM, with win probability, rate label and former name.
STANDARD_FUNNEL = Funnel(
    (
        Stage("Prospect", 0, OPEN, 10, "", "Prospecting"),
        Stage(
            "Qualified", 1, OPEN, 20, "Qualified to Buying Process Id.", "Qualification"
        ),
        Stage("Buying Process id.", 2, OPEN, 40, "Buying Process Id. to Short List"),
        Stage("Short List", 3, OPEN, 50, "Short List to Chosen Vendor"),
        Stage("Chosen Vendor", 4, OPEN, 70, "Chosen Vendor to Negotiation/Review"),
        Stage(
            "Negotiation/Review", 5, OPEN, 80, "Negotiation/Review to PO In Progress"
        ),
        Stage("PO In Progress", 6, OPEN, 90, "PO In Progress to Closed Won"),
        Stage("Closed Won", 7, WON, 100),
        Stage(CLOSED_DEFERRED, -1, LOST, 0),
        Stage(CLOSED_LOST, -2, LOST, 0),
    )
)

"""Identify deals sold through a partner, which are excluded from the file reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from funnelscope.operators.cleaning import drop_incomplete_rows
from funnelscope.operators.sizing import estimate_row_count, compute_task_count
from funnelscope.operators.skew import salted_join
from funnelscope.session import get_file_versions


def get_partner_deal_ids(partner_report: DataFrame) -> DataFrame:
    """Return the distinct deal IDs in the partner report, ignoring incomplete rows."""
    return drop_incomplete_rows(partner_report).select("opportunity_id").distinct()


def exclude_partner_deals(
    edits: DataFrame, partner_report: DataFrame, edit_id: str = "event_seq"
) -> DataFrame:
    """Drop all edits of partner deals. `edit_id` salts the join and should vary within a deal."""
    partner_ids = get_partner_deal_ids(partner_report)
    non_partner_edits = salted_join(
        edits, partner_ids, ["opportunity_id"], "left_anti", spread_by=edit_id
    )
    return non_partner_edits.select(*edits.columns)


class PartnerDealCache:
    """Cache partner deal IDs on the executors for lookups in every streaming micro-batch.

    A plain join would shuffle or broadcast the whole report for each batch. With the cache, only
    the batch's deal IDs are shuffled, and the report is reloaded only when its files change.
    """

    def __init__(self) -> None:
        self._ids: DataFrame | None = None
        self._versions: dict[str, tuple[int, int]] | None = None
        self._n_tasks = 0

    def matching(self, edits: DataFrame, partner_report: DataFrame) -> DataFrame:
        """Return the partner deal IDs present in `edits`. `partner_report` must be file-backed."""
        versions = get_file_versions(partner_report)
        if versions != self._versions:
            self.close()
            n_tasks = compute_task_count(
                partner_report.sparkSession, estimate_row_count(partner_report)
            )
            self._ids = (
                get_partner_deal_ids(partner_report)
                .repartition(n_tasks, "opportunity_id")
                .persist()
            )
            # Spark only knows a cached DataFrame's partitioning once it has been materialized.
            self._ids.count()
            self._versions, self._n_tasks = versions, n_tasks
        batch_ids = edits.select("opportunity_id").distinct()
        copartitioned_ids = batch_ids.repartition(self._n_tasks, "opportunity_id").hint(
            "shuffle_hash"
        )
        return self._ids.join(copartitioned_ids, "opportunity_id", "left_semi")

    def close(self) -> None:
        if self._ids is not None:
            self._ids.unpersist()
        self._ids = self._versions = None

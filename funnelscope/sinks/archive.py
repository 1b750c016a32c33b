"""An edit log split into an archive of old fiscal years and a live log of later years.

The live log also carries forward the latest archived edit per deal and field. This is the only
archived data that reports on later years need, for example to tell when a deal entered its stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns
from funnelscope.functions.dates import fiscal_year
from funnelscope.operators.timeline import EDIT_ORDER
from funnelscope.session import materialize, temporary_steps
from funnelscope.sinks.tables import VersionedTable
from funnelscope.sources.schemas import conform_to_schema, get_ddl


class ArchivedLog:
    """An edit log stored as an `archive` table partitioned by `fiscal_year` and a `live` table.

    On carried-forward rows, the live table's `n_archived` column holds the number of archived
    edits for that deal and field. On all other rows it is 0.
    """

    def __init__(self, spark: SparkSession, archive: str, live: str) -> None:
        edit_ddl = get_ddl("field_history")
        self.archive = VersionedTable(
            spark, archive, f"{edit_ddl}, fiscal_year int", ["fiscal_year"]
        )
        self.live = VersionedTable(spark, live, f"{edit_ddl}, n_archived bigint")

    def retain(self, first_fiscal_year: int, new_edits: DataFrame) -> None:
        """Ingest edits of any date and archive those before `first_fiscal_year`.

        The archive is written first, and the live log is replaced only after validating that no
        edit would be lost. A failure between the writes leaves some edits in both tables until the
        next run. Edits already in a table are skipped, so reruns are idempotent and write nothing.
        """
        if (
            not self.archive.read()
            .filter(F.col("fiscal_year") >= first_fiscal_year)
            .isEmpty()
        ):
            raise ValueError(
                f"edits of fiscal {first_fiscal_year} or later are already archived"
            )
        should_archive = fiscal_year("edit_ts") < first_fiscal_year
        input_edits = (
            self.live.read()
            .drop("n_archived")
            .union(conform_to_schema(new_edits, "field_history"))
        )
        with temporary_steps(new_edits.sparkSession):
            edits = materialize(input_edits.distinct()).withColumn(
                "n_archived", F.lit(0)
            )
            self._archive(edits.filter(should_archive))
            live_rows = edits.filter(~should_archive).unionByName(
                materialize(self._carried_in())
            )
            self._require_all(input_edits, live_rows)
            if self._differs(live_rows):
                self.live.replace(live_rows)

    def _archive(self, old_edits: DataFrame) -> None:
        """Append unarchived edits. Duplicates share a fiscal year, so other years are pruned."""
        edits_with_year = old_edits.withColumn("fiscal_year", fiscal_year("edit_ts"))
        years = edits_with_year.agg(F.collect_set("fiscal_year")).first()[0]
        archived_edits = self.archive.read().filter(F.col("fiscal_year").isin(years))
        missing_edits = materialize(
            edits_with_year.join(archived_edits, "event_seq", "left_anti")
        )
        if not missing_edits.isEmpty():
            self.archive.append(
                missing_edits.hint("rebalance", "fiscal_year"), uuid.uuid4().hex
            )

    def _carried_in(self) -> DataFrame:
        """Read the latest edit per deal and field from the archive, to tolerate partial runs."""
        latest_edit = F.max(
            F.struct(*EDIT_ORDER, "old_value", "new_value", "loaded_ts")
        )
        grouped = self.archive.read().groupBy("opportunity_id", "field_event")
        latest_per_field = grouped.agg(
            *alias_columns(last=latest_edit, n_archived=F.count("*"))
        )
        return latest_per_field.select(
            "opportunity_id", "field_event", "last.*", "n_archived"
        )

    def _require_all(self, input_edits: DataFrame, live_rows: DataFrame) -> None:
        retained_keys = (
            self.archive.read().select("event_seq").union(live_rows.select("event_seq"))
        )
        n_lost = (
            input_edits.select("event_seq")
            .distinct()
            .join(retained_keys, "event_seq", "left_anti")
            .count()
        )
        if n_lost:
            raise RuntimeError(
                f"{n_lost} edits would be in neither store; the live log is kept"
            )

    def _differs(self, live_rows: DataFrame) -> bool:
        key_counts = (
            live_rows.unionByName(self.live.read())
            .groupBy("event_seq", "n_archived")
            .count()
        )
        return (
            not self.live.exists()
            or not key_counts.filter(F.col("count") == 1).isEmpty()
        )

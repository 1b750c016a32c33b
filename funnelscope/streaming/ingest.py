"""Streaming jobs that append cleaned rows to a table exactly once."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.columns import alias_columns
from funnelscope.operators.buckets import BucketedLookup
from funnelscope.operators.cleaning import MISSING_STAGE, clean_history
from funnelscope.operators.extract import EDIT_COLUMNS, tracked_edits, join_deals
from funnelscope.operators.partners import PartnerDealCache, exclude_partner_deals
from funnelscope.plans.exports.inputs import partner_rows
from funnelscope.session import materialize, resolve_output_dir
from funnelscope.sinks.tables import VersionedTable
from funnelscope.sources.exports import filter_accepted, filter_rejected
from funnelscope.sources.schemas import get_ddl
from funnelscope.sources.warehouse import Warehouse
from funnelscope.sources.workbooks import parse_workbooks, read_workbook_stream
from funnelscope.streaming.runner import FILES_PER_BATCH, deduplicate_stream, run_stream

_CLEAN_EDITS_SCHEMA = (
    "event_seq bigint, opportunity_id string, edit_ts timestamp_ntz, event string, "
    "old_value string, new_value string, deal_type string, owner_id string"
)
_REJECTS_SCHEMA = "file_name string, row_no bigint, reason string, error string"


def stream_clean_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Deduplicate and clean incoming tracked edits, and enrich them with deal type and owner.

    The deal table is read once, when the run starts.
    """
    warehouse = Warehouse(spark, source)
    output_dir = f"{resolve_output_dir(spark, target)}/live_history"
    edits_table = VersionedTable(spark, f"{output_dir}/edits", _CLEAN_EDITS_SCHEMA)
    deals_df = warehouse.deals.select("opportunity_id", "deal_type", "owner_id")
    deal_lookup = BucketedLookup(deals_df, "opportunity_id")

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        clean_df = clean_history(batch_df, warehouse.funnel, warehouse.noise_values)
        edits_table.append(
            join_deals(clean_df, deal_lookup.matching(batch_df), "left"), batch_label
        )

    edits_df = tracked_edits(warehouse.stream("field_history", files_per_batch))
    deduplicated_df = deduplicate_stream(edits_df.select(*EDIT_COLUMNS), ["event_seq"])
    run_stream(deduplicated_df, process_batch, output_dir, poll_seconds)
    return edits_table.read()


def stream_workbook_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    workbook_folder: str | None = None,
    partner_report: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Ingest each new workbook from a landing directory into the clean history exactly once.

    Unreadable files and rejected rows go to a rejects table. Returns a summary of the stored
    history by file and stage entered.
    """
    warehouse = Warehouse(spark, source)
    output_dir = f"{resolve_output_dir(spark, target)}/live_workbooks"
    edits_table = VersionedTable(
        spark, f"{output_dir}/edits", f"{get_ddl('clean_csv')}, edit_ts timestamp_ntz"
    )
    rejects_table = VersionedTable(spark, f"{output_dir}/rejects", _REJECTS_SCHEMA)
    partner_cache = PartnerDealCache()

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        edits_df = filter_accepted(batch_df)
        report_df = partner_rows(warehouse, partner_report)
        partner_deals_df = materialize(
            partner_cache.matching(edits_df, report_df).hint("rebalance")
        )
        direct_df = exclude_partner_deals(edits_df, partner_deals_df, edit_id="row_no")
        edits_table.append(
            clean_history(direct_df, warehouse.funnel, warehouse.noise_values),
            batch_label,
        )
        rejects_table.append(filter_rejected(batch_df), batch_label)

    if workbook_folder:
        files_df = read_workbook_stream(spark, workbook_folder, files_per_batch)
    else:
        files_df = warehouse.stream("workbooks", files_per_batch)
    with closing(partner_cache):
        run_stream(parse_workbooks(files_df), process_batch, output_dir, poll_seconds)
    summary_aggs = alias_columns(
        n_rows=F.count("*"),
        n_from_created=F.count_if(F.col("old_value") == MISSING_STAGE),
        last_edit_ts=F.max("edit_ts"),
    )
    return edits_table.read().groupBy("file_name", "new_value").agg(*summary_aggs)

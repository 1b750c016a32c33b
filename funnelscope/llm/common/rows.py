"""Helpers for reading documents and joining per-document decisions back to their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.functions.columns import record
from funnelscope.llm.common import screens
from funnelscope.operators.skew import salted_join

BROADCAST_ROWS_CONF = "spark.funnelscope.llm.broadcastRows"
KEY_TYPE = "struct<doc_id long, text_hash long>"


def read_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table_name}.parquet")


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`, so other input columns cannot collide with operator columns."""
    return docs_df.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def document_key() -> Column:
    """Build a document join key that tolerates null or duplicate ids. Identical rows share a key."""
    text_hash = F.xxhash64(F.col("text").cast("string"))
    return record(doc_id=F.col("doc_id").cast("long"), text_hash=text_hash)


def row_to_struct(df: DataFrame) -> Column:
    """Pack all columns into a `row` struct to avoid name collisions. Select `row.*` to unpack them."""
    return F.struct(df["*"]).alias("row")


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of narrow, fixed-width rows if it is small enough.

    Broadcasting avoids shuffling the corpus on the other side of the join. Above the row limit set
    by `BROADCAST_ROWS_CONF`, Spark is left to shuffle and to split skewed partitions.
    """
    return (
        F.broadcast(lookup_df)
        if _fits_broadcast_limit(lookup_df, lookup_df.count())
        else lookup_df
    )


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, spread_by: str, how: str = "left"
) -> DataFrame:
    """Join a narrow, materialized table on possibly skewed keys: broadcast if small, else salt."""
    if _fits_broadcast_limit(lookup_df, lookup_df.count()):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how, spread_by=spread_by)


def join_decisions(
    docs_df: DataFrame, decisions_df: DataFrame, how: str, n_values: int | None = None
) -> DataFrame:
    """Join documents on `key` to materialized decisions for a subset, shuffling as little text as possible.

    A small decisions table is broadcast; if it has array columns, pass their total element count as
    `n_values`. For larger tables, a Bloom filter selects candidate documents and only those are
    shuffled. The full corpus is shuffled only when the decisions exceed the filter's capacity.
    """
    n_rows = decisions_df.count()
    if _fits_broadcast_limit(decisions_df, max(n_rows, n_values or 0)):
        return docs_df.join(F.broadcast(decisions_df), "key", how)
    if n_rows > screens.MAX_KEYS:
        return docs_df.join(decisions_df, "key", how)
    candidates_df, unmatched_df = screens.split_by_bloom_filter(
        docs_df, decisions_df, "key"
    )
    joined_df = candidates_df.join(decisions_df, "key", how)
    keeps_unmatched = how in ("left", "left_anti")
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if keeps_unmatched
        else joined_df
    )


def _fits_broadcast_limit(df: DataFrame, n_rows: int) -> bool:
    return n_rows <= int(df.sparkSession.conf.get(BROADCAST_ROWS_CONF, "500000"))

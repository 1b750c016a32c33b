"""File sinks for downstream tools: Parquet tables, CSV reports and JSON outboxes.

Writes overwrite earlier output, so an interrupted job can safely be rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.session import list_file_names
from funnelscope.sources.csv_files import CSV_OPTIONS, read_csv
from funnelscope.sources.schemas import SCHEMAS, conform_to_schema

# CSV files with quoted line breaks are not splittable, so cap the file size.
ROWS_PER_TEXT_FILE = 1_000_000

_log = logging.getLogger(__name__)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as a Parquet table and return the stored rows."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    _log.info("wrote the table %s", path)
    return _stored(df, path)


def overwrite_snapshot_partitions(
    df: DataFrame,
    path: str,
    anchors: Sequence[date] = (),
    partition_column: str = "to_date",
) -> DataFrame:
    """Overwrite the date partitions present in `df`, keep all others, and return the table.

    New files are staged and swapped in only after all are written. Partitions in `anchors` that
    receive no rows are truncated, which dynamic partition overwrite does not do on its own.
    """
    spark = df.sparkSession
    partitions = {f"{partition_column}={anchor}" for anchor in anchors}.intersection(
        list_file_names(spark, path)
    )
    files_before = {
        name: list_file_names(spark, f"{path}/{name}") for name in partitions
    }
    writer = df.write.mode("overwrite").partitionBy(partition_column)
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)
    for name, files in files_before.items():
        if list_file_names(spark, f"{path}/{name}") == files:
            write_table(df.drop(partition_column).limit(0), f"{path}/{name}")
    _log.info("stored snapshots in %s", path)
    return _stored(df, path)


def add_missing_snapshots(df: DataFrame, path: str) -> DataFrame:
    """Write only the `to_date` partitions missing from the table, and return the table."""
    partition = F.concat(F.lit("to_date="), F.col("to_date").cast("string"))
    return overwrite_snapshot_partitions(
        df.filter(~partition.isin(list_file_names(df.sparkSession, path))), path
    )


def write_csv(df: DataFrame, path: str, order_by: Sequence[str] = ()) -> DataFrame:
    """Write UTF-8 CSV files with a header and return the data read back from them.

    With `order_by`, rows are globally sorted when the files are read in name order.
    """
    ordered = df.orderBy(*order_by) if order_by else df
    writer = ordered.write.options(**CSV_OPTIONS, lineSep="\n")
    writer.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_TEXT_FILE).csv(path)
    _log.info("wrote CSV files to %s", path)
    return read_csv(df.sparkSession, path, df.schema)


def write_clean_csv(clean_df: DataFrame, path: str) -> DataFrame:
    """Write a cleaned history for the range reports, filling missing columns with nulls."""
    missing_columns = {
        name: F.lit(None)
        for name in SCHEMAS["clean_csv"]
        if name not in clean_df.columns
    }
    return write_csv(
        conform_to_schema(clean_df.withColumns(missing_columns), "clean_csv"), path
    )


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Write JSON Lines files, including null fields, and return the data read back from them."""
    writer = df.write.options(
        ignoreNullFields=False, maxRecordsPerFile=ROWS_PER_TEXT_FILE
    )
    writer.mode("overwrite").json(path)
    _log.info("wrote JSON lines to %s", path)
    return df.sparkSession.read.schema(df.schema).option("mode", "FAILFAST").json(path)


def write_counts(
    spark: SparkSession, counts: Mapping[str, int], path: str
) -> DataFrame:
    """Log a job's counts, write them as a single JSON object, and return the data read back."""
    _log.info("counted %s", counts)
    columns = (
        F.lit(count).cast("bigint").alias(name) for name, count in counts.items()
    )
    return write_json_lines(spark.range(1, numPartitions=1).select(*columns), path)


def _stored(template_df: DataFrame, path: str) -> DataFrame:
    return (
        template_df.sparkSession.read.schema(template_df.schema)
        .parquet(path)
        .select(*template_df.columns)
    )

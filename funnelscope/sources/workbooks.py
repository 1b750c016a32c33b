"""Read history reports exported as `.xlsx` workbooks.

A workbook is a zip archive and is not splittable, so files are the unit of parallelism; the
format limits a sheet to about a million rows. Python only extracts cell text. Header handling,
date parsing and validation are Spark expressions shared with the CSV exports, and need no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from funnelscope.functions.parsing import parse_serial_date, parse_timestamp
from funnelscope.sources.exports import parse_and_validate_rows, with_header_layout
from funnelscope.sources.warehouse import create_file_stream_reader
from funnelscope.sources.xlsx import unpack

UNREADABLE = "unreadable"
BAD_HEADER = "bad_header"
OK = "ok"

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_ROWS_PER_CHUNK = 2_000
_SHEET_ROW_TYPE = pa.struct(
    {
        "row_no": pa.int64(),
        "cells": pa.list_(pa.string()),
        "number_places": pa.list_(pa.int32()),
    }
)
_CHUNK_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "n_bytes": pa.int64(),
        "error": pa.string(),
        "sheet_names": pa.list_(pa.string()),
        "counts_from_1904": pa.bool_(),
        "header": pa.list_(pa.string()),
        "rows": pa.list_(_SHEET_ROW_TYPE),
    }
)


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in a directory as `file_name` and `content`, regardless of extension."""
    return _select_name_and_content(spark.read.load(folder, "binaryFile"))


def read_workbook_stream(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Streaming version of `read_workbooks`. Files must be moved into the directory atomically."""
    return _select_name_and_content(
        create_file_stream_reader(spark, _FILE_SCHEMA, files_per_batch).load(
            folder, "binaryFile"
        )
    )


def parse_workbooks(workbooks: DataFrame) -> DataFrame:
    """Parse each non-empty data row of the first sheet into a typed row, with `reason` if rejected.

    Every row also carries file metadata: `status`, `error`, `n_bytes` and `sheet_names`. A file
    that yields no rows is kept as a single rejected row with a null `row_no`.
    """
    chunks = workbooks.select("file_name", "content").mapInArrow(
        _read_chunks, from_arrow_schema(_CHUNK_SCHEMA)
    )
    status = (
        F.when(F.col("error").isNotNull(), UNREADABLE)
        .when(F.col("layout").isNull(), BAD_HEADER)
        .otherwise(OK)
    )
    is_ok = F.col("status") == OK
    rows = (
        with_header_layout(chunks)
        .withColumns({"status": status, "sheet_name": F.get("sheet_names", 0)})
        .select("*", F.inline_outer(F.when(is_ok, F.col("rows"))))
    )
    reject_reason = F.when(~is_ok, F.col("status")).when(
        F.col("row_no").isNull(), "no_rows"
    )
    metadata_columns = [
        "file_name",
        "status",
        "error",
        "n_bytes",
        "sheet_names",
        "sheet_name",
        "row_no",
    ]
    return parse_and_validate_rows(
        rows,
        metadata_columns,
        lambda index: F.get("cells", index),
        _parse_timestamp_cell,
        reject_reason,
    )


def _select_name_and_content(files: DataFrame) -> DataFrame:
    return files.select(
        F.substring_index("path", "/", -1).alias("file_name"), "content"
    )


def _parse_timestamp_cell(column: str) -> Column:
    """A number in a date column is a serial date; the same digits as text are not."""
    is_numeric = F.array_contains("number_places", F.col("layout")[column])
    serial_date = parse_serial_date(column, "counts_from_1904")
    return F.when(is_numeric, serial_date).otherwise(parse_timestamp(column))


def _read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse files into chunks of sheet rows. Each chunk carries the header to avoid a join."""
    for batch in batches:
        for file_name, content in zip(
            batch["file_name"], batch["content"], strict=True
        ):
            yield from _read_file_chunks(file_name.as_py(), content.as_py())


def _read_file_chunks(file_name: str, content: bytes) -> Iterator[pa.RecordBatch]:
    workbook = unpack(content, _pack_rows)
    header, chunks = workbook.pop("rows")
    metadata = {
        **workbook,
        "file_name": file_name,
        "n_bytes": len(content),
        "header": header,
    }
    metadata_batch = pa.RecordBatch.from_pylist([metadata], _CHUNK_SCHEMA).drop_columns(
        "rows"
    )
    for rows in chunks:
        yield metadata_batch.append_column(
            "rows", pa.ListArray.from_arrays([0, len(rows)], rows)
        )


def _pack_rows(rows: Iterator[dict]) -> tuple[list[str] | None, list[pa.Array]]:
    """Return a sheet's header, and its data rows packed into one or more Arrow arrays."""
    header, chunks = None, []
    for batch in batched(rows, _ROWS_PER_CHUNK):
        header = header or next(
            (row["cells"] for row in batch if row["row_no"] == 1), None
        )
        if data_rows := [row for row in batch if row["row_no"] > 1]:
            chunks.append(pa.array(data_rows, _SHEET_ROW_TYPE))
    return header, chunks or [pa.array([], _SHEET_ROW_TYPE)]

"""Read CSV exports of history reports line by line, so that every line is accounted for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelscope.functions.columns import evaluate_once, alias_columns, null_if_empty
from funnelscope.functions.parsing import split_csv_line, parse_timestamp, unquote
from funnelscope.operators.skew import salted_join
from funnelscope.session import materialize
from funnelscope.sources.exports import parse_and_validate_rows, with_header_layout

# Each block adds about 300 bytes to the broadcast and by default covers up to 128 MB of input.
MAX_BROADCAST_BLOCKS = 1_000_000

_BLOCK_KEY_COLUMNS = ["path", "start", "length"]
_PART_PATH_PATTERN = r"/export=([^/]+)/first_line=(\d+)/[^/]+\z"


def read_export_lines(
    spark: SparkSession, folder: str, *, broadcast_blocks: int = MAX_BROADCAST_BLOCKS
) -> DataFrame:
    """Read the exports in a folder as `file_name`, `line_no`, `line` and the export's `layout`.

    An export is either a single file or multipart, with one file per `export=NAME/first_line=N`.
    Large files are read in blocks, and line numbers are computed within each partition from the row
    ID of the block's first line. A first pass materializes that ID, the line offset and the header
    for each block. Lines are not shuffled unless there are more than `broadcast_blocks` blocks.
    """
    text = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    columns = alias_columns(
        path="_metadata.file_path",
        start="_metadata.file_block_start",
        length="_metadata.file_block_length",
        row_id=F.monotonically_increasing_id(),
        line=F.regexp_replace("value", r"\r\z", ""),
    )
    lines = text.select(*columns)
    blocks = materialize(_blocks(lines))
    if blocks.count() <= broadcast_blocks:
        blocks = F.broadcast(blocks)

    # Row IDs are stable across passes as long as Spark computes the same file splits.
    line_in_block = F.col("row_id") - F.col("first_id") + 1
    line_no = F.when(
        line_in_block.between(1, F.col("n_lines")),
        F.col("lines_before") + line_in_block,
    )
    checked_line_no = line_no.otherwise(
        F.raise_error("an export was split anew while being read")
    )
    joined = lines.join(blocks, _BLOCK_KEY_COLUMNS, "left")
    return joined.select(
        "file_name", checked_line_no.alias("line_no"), "line", "layout"
    )


def _blocks(lines: DataFrame) -> DataFrame:
    """Return each block's `file_name`, `first_id`, `n_lines`, `lines_before` and header `layout`."""
    export_name, first_line_no = (
        null_if_empty(F.regexp_extract("path", _PART_PATH_PATTERN, n)) for n in (1, 2)
    )
    source_columns = alias_columns(
        file_name=_percent_decode(
            F.coalesce(_percent_decode(export_name), F.substring_index("path", "/", -1))
        ),
        part_start=F.coalesce(first_line_no.cast("bigint"), F.lit(1)),
    )
    block_aggs = alias_columns(
        n_lines=F.count("*"), first_id=F.min("row_id"), first=F.min_by("line", "row_id")
    )
    export_window = Window.partitionBy("file_name").orderBy("part_start", "start")
    part_window = Window.partitionBy("file_name", "part_start").orderBy("start")
    header = F.first(F.when(F.col("part_start") == 1, F.col("first"))).over(
        export_window
    )
    offset_in_part = F.sum("n_lines").over(part_window) - F.col("n_lines")
    file_columns = alias_columns(
        header=_parse_header_cells(header),
        lines_before=F.col("part_start") - 1 + offset_in_part,
    )
    blocks = (
        lines.groupBy(_BLOCK_KEY_COLUMNS).agg(*block_aggs).select("*", *source_columns)
    )
    return with_header_layout(
        blocks.select(
            *_BLOCK_KEY_COLUMNS, "file_name", "first_id", "n_lines", *file_columns
        )
    )


def headers(lines: DataFrame) -> DataFrame:
    """Return each file's `header` as an array of strings, or null if its first line is malformed."""
    first_lines = lines.filter(F.col("line_no") == 1)
    return first_lines.select(
        "file_name", evaluate_once(header=_parse_header_cells(F.col("line")))
    )


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into a typed row. Rejected rows have a `reason` and the raw `line`."""
    data_lines = lines.filter(F.col("line_no") > 1)
    if "layout" not in lines.columns:
        layouts = with_header_layout(headers(lines))
        data_lines = salted_join(
            data_lines, layouts, ["file_name"], "left", spread_by="line_no"
        )
    rows = data_lines.select("*", evaluate_once(cells=split_csv_line("line")))
    format_error = (
        F.when(F.col("layout").isNull(), "bad_header")
        .when(F.col("line") == "", "blank")
        .when(~F.array_size("cells").eqNullSafe(F.col("layout.width")), "malformed")
    )
    parsed = parse_and_validate_rows(
        rows,
        ["file_name", "line_no", "line"],
        _get_cell_text,
        parse_timestamp,
        format_error,
    )
    return parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))


def _percent_decode(encoded: Column) -> Column:
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def _parse_header_cells(line: Column) -> Column:
    cells = split_csv_line(F.regexp_replace(line, "\\A\N{BYTE ORDER MARK}", ""))
    return F.transform(cells, unquote)


def _get_cell_text(place: Column) -> Column:
    return null_if_empty(unquote(F.get("cells", place)))

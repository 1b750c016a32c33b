"""Build `.xlsx` files from raw XML and parse them with a naive reference reader."""

from __future__ import annotations

import io
import re
import zipfile
from datetime import datetime, timedelta
from xml.dom import minidom
from xml.sax.saxutils import escape, quoteattr

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_DATE_FORMATS = ["%Y-%m-%d %H:%M:%S", "%m/%d/%Y %I:%M %p", "%m/%d/%Y", "%m/%d/%y"]

HEADER = ["Opportunity ID", "Field / Event", "Old Value", "New Value", "Edit Date"]


def build_workbook_parts(
    sheets: dict[str, list[list]], text="shared", from_1904=False
) -> dict[str, str]:
    """Build a workbook's XML parts, with worksheet files numbered in reverse tab order.

    `text` selects how strings are stored: "shared", "inline" or "runs" (rich text runs).
    """
    shared_strings: list[str] = []

    def render_cell(address, value):
        if isinstance(value, datetime):
            value = (value - _excel_epoch(from_1904)) / timedelta(days=1)
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        segments = [value[:2], value[2:]] if text == "runs" else [value]
        tags = [f"<t>{escape(segment, {'\r': '_x000D_'})}</t>" for segment in segments]
        if text == "inline":
            return f'<c r="{address}" t="inlineStr"><is>{tags[0]}</is></c>'
        runs = "".join(f"<r>{tag}</r>" for tag in tags) + "<rPh><t>guide</t></rPh>"
        shared_strings.append(runs if text == "runs" else tags[0])
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_no, values):
        non_null = (
            (index, value) for index, value in enumerate(values) if value is not None
        )
        cells = (
            render_cell(f"{'A' * (index // 26)}{chr(65 + index % 26)}{row_no}", v)
            for index, v in non_null
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    def render_relationships(*targets):
        tags = (
            f'<Relationship Id="{i}" Type="{_RELATIONSHIPS_NS}/{k}" Target="{t}"/>'
            for i, k, t in targets
        )
        return f"<Relationships>{''.join(tags)}</Relationships>"

    parts = {}
    sheets_xml = ""
    targets = [("s", "sharedStrings", "/xl/sharedStrings.xml")]
    for sheet_id, (name, rows) in zip(
        range(len(sheets), 0, -1), sheets.items(), strict=True
    ):
        rows_xml = "".join(
            render_row(*numbered_row) for numbered_row in enumerate(rows, start=1)
        )
        part = f"worksheets/sheet{sheet_id}.xml"
        parts[f"xl/{part}"] = (
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="r{sheet_id}"/>'
        )
        targets.append((f"r{sheet_id}", "worksheet", part))
    workbook_xml = (
        f'<workbookPr date1904="{int(from_1904)}"/><sheets>{sheets_xml}</sheets>'
    )
    return {
        "_rels/.rels": render_relationships(("b", "officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{workbook_xml}</workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(*targets),
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{''.join(f'<si>{s}</si>' for s in shared_strings)}</sst>",
        **parts,
    }


def zip_parts(parts: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, xml in parts.items():
            package.writestr(name, xml)
    return buffer.getvalue()


def workbook(rows: list[list], **options) -> bytes:
    return zip_parts(
        build_workbook_parts({"Edits": rows, "Notes": [HEADER, *rows[1:2]]}, **options)
    )


def reference_read_workbook(
    content: bytes,
) -> tuple[list[str], list[dict] | None] | None:
    """Return the sheet names and the first sheet's rows as dicts keyed by column name.

    The rows are None if the header is invalid. Return None if the content is not a ZIP file.
    """
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    package = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag_name):
        if part not in package.namelist():
            return []
        return minidom.parseString(package.read(part)).getElementsByTagName(tag_name)

    def get_text(node, tag_name):
        return "".join(
            c.data
            for tag in node.getElementsByTagName(tag_name)
            for c in tag.childNodes
        )

    def parse_cell(cell):
        cell_type = cell.getAttribute("t")
        if cell_type == "inlineStr":
            return get_text(cell, "t")
        return (
            shared_strings[int(get_text(cell, "v"))]
            if cell_type == "s"
            else float(get_text(cell, "v"))
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    sheets = find_elements("xl/workbook.xml", "sheet")
    from_1904 = (
        find_elements("xl/workbook.xml", "workbookPr")[0].getAttribute("date1904")
        == "1"
    )
    rels = {
        rel.getAttribute("Id"): rel
        for rel in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    grid: dict[int, dict] = {}
    for cell in find_elements(
        "xl/" + rels[sheets[0].getAttribute("r:id")].getAttribute("Target"), "c"
    ):
        column_ref, row_no = re.fullmatch(
            r"([A-Z]+)(\d+)", cell.getAttribute("r")
        ).groups()
        if parse_cell(cell) != "":
            grid.setdefault(int(row_no), {})[column_ref] = parse_cell(cell)

    sheet_names = [sheet.getAttribute("name") for sheet in sheets]
    column_names = {
        column_ref: re.sub(r"[ /\\]", "", cell)
        for column_ref, cell in grid.pop(1, {}).items()
    }
    distinct_names = set(column_names.values())
    if (
        len(distinct_names) < len(column_names)
        or not {re.sub("[ /]", "", name) for name in HEADER} <= distinct_names
    ):
        return sheet_names, None
    rows = [
        {"row_no": n, **{column_names.get(k): v for k, v in row.items()}}
        for n, row in grid.items()
    ]
    for row in rows:
        for name in ("EditDate", "CreatedDate", "StageChangeDate"):
            row[name] = _parse_timestamp(row.get(name), from_1904)
    return sheet_names, rows


def _excel_epoch(from_1904: bool) -> datetime:
    return datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)


def _parse_timestamp(cell, from_1904: bool) -> datetime | None:
    if isinstance(cell, float):
        return _excel_epoch(from_1904) + timedelta(seconds=round(cell * 86_400))
    for date_format in _DATE_FORMATS:
        try:
            return datetime.strptime(cell or "", date_format)
        except ValueError:
            continue
    return None

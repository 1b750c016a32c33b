"""Extract cell text from the first sheet of an `.xlsx` file. This code runs on executors."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from xml.etree import ElementTree

# Raised by the zip and XML readers when a file is truncated, encrypted or not a workbook.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    OSError,
    LookupError,
    ValueError,
    RuntimeError,
)
_ESCAPED_CHARACTER_PATTERN = re.compile(r"_x(00[0-7][0-9A-Fa-f])_")
_MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384

RowCollector = Callable[[Iterator[dict]], object]


def unpack(content: bytes, gather: RowCollector = list) -> dict:
    """Parse a workbook into `sheet_names` (tab order), `counts_from_1904` and first-sheet `rows`.

    An unreadable file returns `error` and empty `rows` instead. `gather` consumes the rows as they
    are parsed, and its return value is stored under `rows`.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as package:
            return _read_workbook(package, gather)
    except _CORRUPT_FILE_ERRORS as exc:
        return {"error": f"{type(exc).__name__}: {exc}", "rows": gather(iter(()))}


def _read_workbook(package: zipfile.ZipFile, gather: RowCollector) -> dict:
    workbook_part = _read_relationships(package, "")["officeDocument"]
    parts = _read_relationships(package, workbook_part)
    workbook = ElementTree.fromstring(package.read(workbook_part))
    sheets = [
        {_local_name(name): value for name, value in sheet.items()}
        for sheet in workbook.iterfind("{*}sheets/{*}sheet")
    ]
    sheet_parts = [package.getinfo(parts[sheet["id"]]).filename for sheet in sheets]
    # Read each part to EOF to verify its checksum. The two large parts (first sheet and shared
    # strings) are read below.
    for name in sorted(
        set(package.namelist()) - {sheet_parts[0], parts.get("sharedStrings")}
    ):
        with package.open(name) as part:
            while part.read(1 << 20):
                pass
    properties = workbook.find("{*}workbookPr")
    shared_strings = []
    if "sharedStrings" in parts:
        shared_strings = [
            _parse_rich_text(item)
            for item in _iter_elements(package, parts["sharedStrings"], "si")
        ]
    return {
        "sheet_names": [sheet["name"] for sheet in sheets],
        "counts_from_1904": properties is not None
        and properties.get("date1904") in ("1", "true"),
        "rows": gather(_iter_rows(package, sheet_parts[0], shared_strings)),
    }


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        package.read(posixpath.join(folder, f"_rels/{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _iter_rows(
    package: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> Iterator[dict]:
    """Yield the rows that have a non-empty cell. XLSX omits empty cells, so gaps become nulls."""
    cached_column_index = cache(_column_index)
    row_no = 0
    for row in _iter_elements(package, part, "row"):
        row_no = int(row.get("r", row_no + 1))
        if not 1 <= row_no <= _MAX_ROWS:
            raise ValueError(f"{row_no} is no row")
        index, text_by_index, numeric_indexes = -1, {}, []
        for cell in row:
            cell_ref = cell.get("r")
            cell_type = cell.get("t", "n")
            index = (
                cached_column_index(cell_ref.rstrip("0123456789"))
                if cell_ref
                else index + 1
            )
            if text := _parse_cell_text(cell, cell_type, shared_strings):
                text_by_index[index] = text
                if cell_type == "n":
                    numeric_indexes.append(index)
        if text_by_index:
            cells = [
                text_by_index.get(index) for index in range(max(text_by_index) + 1)
            ]
            yield {"row_no": row_no, "cells": cells, "number_places": numeric_indexes}


def _parse_cell_text(
    cell: ElementTree.Element, cell_type: str, shared_strings: list[str]
) -> str | None:
    for child in cell:
        tag = _local_name(child.tag)
        if tag == "is":
            return _parse_rich_text(child)
        if tag == "v" and child.text:
            return shared_strings[int(child.text)] if cell_type == "s" else child.text
    return None


def _parse_rich_text(item: ElementTree.Element) -> str:
    """Return the plain text or concatenated rich text runs, excluding phonetic runs."""
    nodes = (
        node
        for child in item
        if _local_name(child.tag) != "rPh"
        for node in child.iter()
    )
    text = "".join(node.text or "" for node in nodes if _local_name(node.tag) == "t")
    return _ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _column_index(letters: str) -> int:
    number = sum(
        (ord(letter) - 64) * 26**power for power, letter in enumerate(reversed(letters))
    )
    if not 1 <= number <= _MAX_COLUMNS:
        raise ValueError(f"{letters!r} is no column")
    return number - 1


def _iter_elements(
    package: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    with package.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if _local_name(element.tag) == tag:
                yield element
                element.clear()


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]

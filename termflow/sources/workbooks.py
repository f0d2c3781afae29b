"""Spreadsheet (.xlsx) workbooks decoded from raw bytes.

Input is any DataFrame with a file name and a binary column -- for example
``spark.read.format("binaryFile").load(folder)`` -- so reading is spread over
executors, one task handling whole files (a workbook cannot be split).  The
first sheet is read row by row as its XML is parsed, with its first row as the
header, so a task holds the file's bytes and its shared strings but never the
whole sheet.  Only the cell types a registrar export uses are decoded: shared
strings, inline strings, numbers and booleans; empty cells are null.
"""

from __future__ import annotations

import io
import re
import xml.etree.ElementTree as ET
import zipfile
import zlib
from collections.abc import Callable, Iterator
from xml.parsers import expat

import pandas as pd
from pyspark.sql import DataFrame

CELLS_TYPE = "array<struct<header:string,value:string>>"
OUTPUT_SCHEMA = f"path string, row_num bigint, cells {CELLS_TYPE}"
#: Rows that a task hands on at once.
BATCH_ROWS = 5_000

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}Relationship"
_LETTERS = re.compile(r"[A-Z]+")


class DamagedWorkbookError(ValueError):
    """The bytes are no complete workbook."""


def _column(ref: str) -> int:
    n = 0
    for letter in _LETTERS.match(ref)[0]:
        n = n * 26 + ord(letter) - 64
    return n - 1


def _text(element) -> str:
    return "".join(t.text or "" for t in element.iter(f"{_MAIN}t"))


def _first_sheet(z: zipfile.ZipFile) -> str:
    sheet = ET.fromstring(z.read("xl/workbook.xml")).find(f"{_MAIN}sheets/{_MAIN}sheet")
    wanted = sheet.get(f"{{{_REL_NS}}}id")
    for rel in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).iter(_PKG_REL):
        if rel.get("Id") == wanted:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else "xl/" + target
    raise DamagedWorkbookError("the first sheet is not in the file")


def _elements(z: zipfile.ZipFile, member: str, tag: str) -> Iterator[ET.Element]:
    """The elements of one kind, each forgotten once the next is asked for."""
    with z.open(member) as file:
        parents = []
        for event, element in ET.iterparse(file, events=("start", "end")):
            if event == "start":
                parents.append(element)
                continue
            parents.pop()
            if element.tag == tag:
                yield element
                if parents:
                    parents[-1].clear()


def _open(content: bytes) -> tuple[zipfile.ZipFile, str, list[str]]:
    """The archive, the first sheet's name in it and the shared strings, after a check that all can be read to the end."""
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        sheet, strings = _first_sheet(z), "xl/sharedStrings.xml"
        with z.open(sheet) as file:
            expat.ParserCreate().ParseFile(file)
        shared = [_text(si) for si in _elements(z, strings, f"{_MAIN}si")] if strings in z.namelist() else []
    except (zipfile.BadZipFile, zlib.error, EOFError, KeyError, AttributeError, ET.ParseError, expat.ExpatError) as e:
        raise DamagedWorkbookError(str(e)) from e
    return z, sheet, shared


def read_rows(content: bytes, number: Callable[[str], str] = str) -> Iterator[list[str | None]]:
    """The rows of the first sheet as lists of cell texts, None where empty; ``number`` is applied to numeric cells.

    Rows and cells without a reference follow the one before; rows that are
    left out are empty, and empty rows at the end don't count.  A damaged
    workbook raises an error before its first row.
    """
    z, sheet, shared = _open(content)

    def value(cell: ET.Element) -> str | None:
        kind, v = cell.get("t", "n"), cell.find(f"{_MAIN}v")
        if kind == "inlineStr":
            inline = cell.find(f"{_MAIN}is")
            return None if inline is None else _text(inline)
        if v is None or v.text is None:
            return None
        if kind == "s":
            return shared[int(v.text)] if int(v.text) < len(shared) else None
        if kind == "b":
            return "TRUE" if v.text == "1" else "FALSE"
        return number(v.text) if kind == "n" else v.text

    passed = written = 0
    for row in _elements(z, sheet, f"{_MAIN}row"):
        passed = int(row.get("r") or passed + 1)
        cells: list[str | None] = []
        for cell in row.findall(f"{_MAIN}c"):
            at = _column(cell.get("r")) if cell.get("r") else len(cells)
            cells += [None] * (at + 1 - len(cells))
            cells[at] = value(cell)
        if any(c is not None for c in cells):
            for _ in range(written + 1, passed):
                yield []
            yield cells
            written = passed


def _decode(batches: Iterator[pd.DataFrame], path_col: str, content_col: str) -> Iterator[pd.DataFrame]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            for path, content in zip(batch[path_col], batch[content_col]):
                try:
                    found = read_rows(bytes(content if content is not None else b""))
                    header = [h or "" for h in next(found, [])]
                except DamagedWorkbookError:
                    yield path, 0, None
                    continue
                for n, cells in enumerate(found, 1):
                    cells = cells + [None] * (len(header) - len(cells))
                    yield path, n, [{"header": h, "value": v} for h, v in zip(header, cells)]

    held = []
    for row in rows():
        held.append(row)
        if len(held) == BATCH_ROWS:
            yield pd.DataFrame(held, columns=["path", "row_num", "cells"])
            held = []
    yield pd.DataFrame(held, columns=["path", "row_num", "cells"])


def scan_workbooks(files: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """Rows of the first sheet of every workbook in ``files``: path, row_num (from 1) and cells by header.

    A damaged workbook gives one row with row_num 0 and no cells.
    """
    return files.select(path_col, content_col).mapInPandas(
        lambda it: _decode(it, path_col, content_col), OUTPUT_SCHEMA
    )

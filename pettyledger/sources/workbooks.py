"""Decoding a folder of XLSX workbooks into one row per sheet row.

``read_workbooks`` lists the files with Spark's ``binaryFile`` source and decodes each workbook
inside an executor (``mapInPandas``), so decoding runs in parallel across files and nothing
passes through the driver. A workbook is a zip archive that cannot be split, so one workbook
is decoded by one task. Each sheet row becomes ``(file, sheet, row_idx, cells)``: true 0-based
row numbers (rows the sheet does not store are absent), one text per column up to the sheet's width, null
for an empty cell, cached formula results, and date-formatted numbers turned into ISO text.
``read_uploads`` also gives each sheet's place in its workbook and the time of the upload.

Sheets are parsed row by row, once to find their width and once for the cells, so a task holds a
workbook's file and its shared strings, but never a whole sheet.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterator
from itertools import islice
from typing import IO
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pettyledger.schemas import SHEET_ROWS

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"

# Built-in number formats that display dates or times (ECMA-376, part 1, 18.8.30).
DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}

_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def _elements(source: IO[bytes], tag: str) -> Iterator[ET.Element]:
    """The elements of a tag, each forgotten once the next one is asked for."""
    parents = []
    for event, node in ET.iterparse(source, events=("start", "end")):
        if event == "start":
            parents.append(node)
            continue
        parents.pop()
        if node.tag == f"{{{NS['m']}}}{tag}":
            yield node
            parents[-1].remove(node)


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        source = zf.open("xl/sharedStrings.xml")
    except KeyError:
        return []
    with source:
        return [_text_of(si) for si in _elements(source, "si")]


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell formats that display a date."""
    try:
        root = ET.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    for fmt in root.findall("m:numFmts/m:numFmt", NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", "")).lower()
        custom[int(fmt.get("numFmtId"))] = any(ch in code for ch in "dy") or "mm/" in code
    dates = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", NS)):
        fid = int(xf.get("numFmtId", "0"))
        if fid in DATE_FORMAT_IDS or custom.get(fid, False):
            dates.add(i)
    return dates


def _serial_to_text(value: str, date1904: bool) -> str:
    serial = float(value)
    base = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
    try:
        moment = base + dt.timedelta(days=serial)
    except (OverflowError, ValueError):  # a number far from any date, in a cell that is styled as one
        return value
    if abs(serial - round(serial)) < 1e-9:
        return moment.date().isoformat()
    return moment.replace(microsecond=0).isoformat(sep=" ")


def _sheets(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, archive path) in workbook order."""
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("pr:Relationship", NS)}
    out = []
    for sheet in book.findall("m:sheets/m:sheet", NS):
        target = targets[sheet.get(_REL_ID)]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((sheet.get("name"), path))
    return out


def _is_date1904(zf: zipfile.ZipFile) -> bool:
    pr = ET.fromstring(zf.read("xl/workbook.xml")).find("m:workbookPr", NS)
    return pr is not None and pr.get("date1904") in ("1", "true")


def _saved_at(zf: zipfile.ZipFile) -> str | None:
    """When the workbook says it was saved last."""
    try:
        node = ET.fromstring(zf.read("docProps/core.xml")).find("{http://purl.org/dc/terms/}modified")
    except KeyError:
        return None
    return None if node is None else node.text


def decode_workbook(content: bytes, keep_empty: bool = False) -> Iterator[tuple[int, str, int, list[str | None], str | None]]:
    """Yield (sheet_no, sheet, row_idx, cells, saved_at) for every row element of every sheet, in order.

    A text cell without any text counts as an empty cell, unless ``keep_empty`` is set.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        strings, dates, date1904, saved_at = _shared_strings(zf), _date_styles(zf), _is_date1904(zf), _saved_at(zf)

        def text_of_cell(cell: ET.Element) -> str | None:
            kind, value = cell.get("t", "n"), cell.find("m:v", NS)
            if kind == "inlineStr":
                node = cell.find("m:is", NS)
                return None if node is None else _text_of(node)
            if value is None or value.text is None:
                return None
            if kind == "s":
                return strings[int(value.text)]
            if kind == "b":
                return "TRUE" if value.text.strip() == "1" else "FALSE"
            if kind == "n" and int(cell.get("s", "0")) in dates:
                return _serial_to_text(value.text, date1904)
            return value.text

        def rows(path: str) -> Iterator[tuple[int, dict[int, str]]]:
            with zf.open(path) as source:
                row_idx = -1
                for row in _elements(source, "row"):
                    row_idx = int(row.get("r")) - 1 if row.get("r") else row_idx + 1
                    cells, col = {}, -1
                    for cell in row.findall("m:c", NS):
                        ref = _CELL_REF.match(cell.get("r", ""))
                        col = _column_index(ref.group(1)) if ref else col + 1
                        value = text_of_cell(cell)
                        if value or (keep_empty and value is not None):
                            cells[col] = value
                    yield row_idx, cells

        for sheet_no, (name, path) in enumerate(_sheets(zf)):
            width = max((max(cells, default=-1) + 1 for _, cells in rows(path)), default=0)
            for row_idx, cells in rows(path):
                yield sheet_no, name, row_idx, [cells.get(i) for i in range(width)], saved_at


CHUNK_ROWS = 10_000  # decoded rows handed on at once


class UnreadableWorkbook(ValueError):
    """A file in the workbook folder is not a readable XLSX archive."""


_DECODED = "file string, sheet_no int, sheet string, row_idx int, cells array<string>, saved_at string"


def _decoder(mark_unreadable: bool, keep_empty: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    names = ["file", "sheet_no", "sheet", "row_idx", "cells", "saved_at"]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for file, content in (pair for batch in batches for pair in zip(batch["file"], batch["content"])):
            rows = decode_workbook(bytes(content), keep_empty)
            try:
                while chunk := list(islice(rows, CHUNK_ROWS)):
                    yield pd.DataFrame([(file, *row) for row in chunk], columns=names)
            except (zipfile.BadZipFile, zlib.error, KeyError, IndexError, ET.ParseError, ValueError) as err:
                if not mark_unreadable:
                    raise UnreadableWorkbook(f"cannot decode workbook {file}: {err}") from err
                yield pd.DataFrame([(file, None, None, None, None, None)], columns=names)
    return decode


def _decoded(files: DataFrame, mark_unreadable: bool, keep_empty: bool) -> DataFrame:
    # ship this module's decoding functions with the task, so workers need not import the package
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return files.select("file", "content").mapInPandas(_decoder(mark_unreadable, keep_empty), _DECODED)


def decode_contents(files: DataFrame, mark_unreadable: bool = False) -> DataFrame:
    """Decode workbooks given as rows (file, content), in chunks of rows.

    An unreadable workbook stops the job. With ``mark_unreadable`` it gives one row without a sheet
    and row number instead, which may follow rows of its readable part.
    """
    return _decoded(files, mark_unreadable, keep_empty=False).select(*SHEET_ROWS.names)


def _files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    root = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", "", folder).rstrip("/")
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "true").load(folder)
            .withColumn("file", F.regexp_extract("path", re.escape(root) + "/(.*)$", 1)))


def read_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx", mark_unreadable: bool = False) -> DataFrame:
    """Decode every workbook under ``folder``; ``file`` is the path relative to the folder."""
    return decode_contents(_files(spark, folder, pattern), mark_unreadable)


def read_uploads(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """The workbooks under ``folder`` as rows of the table ``uploaded_sheets``.

    ``uploaded_at`` is the time at which a workbook says it was saved, else that of its file. An unreadable
    workbook gives one row without a sheet, which may follow rows of its readable part.
    """
    files = _files(spark, folder, pattern)
    rows = _decoded(files, mark_unreadable=True, keep_empty=True)
    times = files.select("file", "modificationTime")
    return rows.join(times, "file").select("file", "sheet_no", "sheet", "row_idx", "cells", F.coalesce(
        F.try_to_timestamp("saved_at"), "modificationTime").alias("uploaded_at"))

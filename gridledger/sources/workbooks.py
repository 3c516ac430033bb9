"""Excel workbooks (.xlsx) decoded inside Spark tasks: one workbook is one unit of work.

Spark has no Excel source, so the bytes of each workbook (from a
``binaryFile`` scan of a folder, or from mail attachments) are decoded by a
small zip and XML reader inside ``mapInArrow``: shared and inline strings,
numbers, booleans, cached formula values and sparse cells. Python emits each
row as a header-to-text map, one workbook at a time; choosing columns and
typing them is left to Spark (``typed_sheet``), so values are validated
JVM-side.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from functools import cache
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger.functions import guard, serial_date_text
from gridledger.sources.tables import PRICE

# The decoder runs in Python workers; ship its code with the task so that
# executors need only pyarrow and the standard library, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "p": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
# Whole tag names are found several times faster than prefixed ones, which counts for parts of every cell.
_CELL, _VALUE, _INLINE, _TEXT = (f"{{{_NS['m']}}}{tag}" for tag in ("c", "v", "is", "t"))

# What decoding adds to the columns of a file: its rows, or why it can't be used.
DECODED_COLUMNS = {
    "sheet": ("string", pa.string()),
    "sheet_no": ("int", pa.int32()),
    "row_no": ("int", pa.int32()),
    "cells": ("map<string,string>", pa.map_(pa.string(), pa.string())),
    "problem": ("string", pa.string()),
}
BROKEN_FILE = (zipfile.BadZipFile, zlib.error, EOFError, KeyError, ValueError, IndexError, ElementTree.ParseError)


@cache
def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(_TEXT))


def _cell_texts(row, shared: list[str]) -> list[str | None]:
    """The texts of a row's cells by column; cells that the file leaves out are None."""
    cells: dict[int, str | None] = {}
    for c in row.findall(_CELL):
        ref = _CELL_REF.match(c.get("r", ""))
        col = _column_index(ref.group(1)) if ref else len(cells)
        kind = c.get("t")
        v = c.find(_VALUE)
        if kind == "s" and v is not None:
            cells[col] = shared[int(v.text)]
        elif kind == "inlineStr":
            is_ = c.find(_INLINE)
            cells[col] = _text(is_) if is_ is not None else None
        elif kind == "b" and v is not None:
            cells[col] = "true" if v.text == "1" else "false"
        else:
            cells[col] = v.text if v is not None else None
    return [cells.get(i) for i in range(max(cells, default=-1) + 1)]


def workbook_sheets(content: bytes) -> Iterator[tuple[str, list[tuple[int | None, list[str | None]]]]]:
    """Yield (name, rows) of every sheet in the workbook's own order; a row is its Excel number and cell texts."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", _NS)]
        rels = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for rel in ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels")).findall("p:Relationship", _NS):
                rels[rel.get("Id")] = posixpath.normpath(posixpath.join("/xl", rel.get("Target"))).lstrip("/")
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        for sheet in book.findall("m:sheets/m:sheet", _NS):
            target, rows = rels.get(sheet.get(f"{{{_NS['r']}}}id")), []
            if target in names:
                root = ElementTree.fromstring(z.read(target))
                rows = [(int(row.get("r")) if row.get("r") else None, _cell_texts(row, shared))
                        for row in root.findall("m:sheetData/m:row", _NS)]
            yield sheet.get("name"), rows


def sheet_rows(content: bytes) -> Iterator[tuple[str, int | None, list[str | None]]]:
    """Yield (sheet name, Excel row number, cell texts by column) for every row of every sheet."""
    for name, rows in workbook_sheets(content):
        for row_no, values in rows:
            yield name, row_no, values


def _decoded_rows(content: bytes | None, layout: dict[str, list[str]] | None) -> list[tuple]:
    """DECODED_COLUMNS of one workbook; a single row with the problem if it isn't one or lacks part of ``layout``."""
    def unusable(problem: str) -> list[tuple]:
        return [(None, None, None, None, problem)]

    try:
        sheets = list(workbook_sheets(content or b""))
    except BROKEN_FILE:
        return unusable("not a workbook")
    headers = {name: rows[0][1] if rows else [] for name, rows in sheets}
    for name, columns in (layout or {}).items():
        if name not in headers:
            return unusable(f"no sheet '{name}'")
        lacking = [c for c in columns if c not in headers[name]]
        if lacking:
            return unusable(f"no column '{lacking[0]}' in sheet '{name}'")
    out = []
    for number, (name, rows) in enumerate(sheets, start=1):
        if layout is not None and name not in layout:
            continue
        for row_no, values in rows[1:]:
            cells = {header: values[i] or None if i < len(values) else None
                     for i, header in enumerate(headers[name]) if header is not None}
            out.append((name, number, row_no, list(cells.items()), None))
    return out


def _decoder(layout: dict[str, list[str]] | None):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = pa.Table.from_batches([batch])
            about = files.drop_columns(["content"])
            for i in range(len(files)):
                rows = _decoded_rows(files["content"][i].as_py(), layout)
                if rows:
                    out = about.take(pa.array([i] * len(rows)))
                    for (name, (_, kind)), values in zip(DECODED_COLUMNS.items(), zip(*rows)):
                        out = out.append_column(name, pa.array(values, kind))
                    yield from out.to_batches()

    return decode


def scan_workbooks(files: DataFrame, layout: dict[str, list[str]] | None = None) -> DataFrame:
    """Rows of every sheet of every workbook, the first row of a sheet being its header.

    ``files`` has content (the bytes) and any columns that describe a file;
    those are repeated on its rows. Added: sheet, sheet_no (place in the
    workbook, from 1), row_no (Excel row number), cells (header to text; empty
    cells are NULL) and problem. A file that isn't a workbook, or lacks a sheet
    or column that ``layout`` (sheet to columns) asks for, gives one row that
    holds nothing but its problem. With a layout, other sheets are left out.
    """
    about = [f"`{f.name}` {f.dataType.simpleString()}" for f in files.schema.fields if f.name != "content"]
    added = [f"{name} {kind}" for name, (kind, _) in DECODED_COLUMNS.items()]
    return files.mapInArrow(_decoder(layout), ", ".join(about + added))


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Like ``scan_workbooks``, but a file that isn't a workbook fails the query."""
    rows = scan_workbooks(files)
    return guard(rows, F.col("problem").isNotNull(), "a file is not a workbook").drop("problem")


def typed_sheet(decoded: DataFrame, sheet: str, columns: dict[str, tuple[str, T.DataType]]) -> DataFrame:
    """One sheet's rows with declared columns: ``columns`` maps header -> (name, type).

    Text that does not fit its type fails the query (ANSI cast).
    """
    rows = decoded.where(F.col("sheet") == sheet)
    return rows.select(
        "source_file", "source_mtime", "row_no",
        *[F.col("cells")[header].cast(dtype).alias(name) for header, (name, dtype) in columns.items()],
    )


def scan_workbook_files(spark: SparkSession, folder: str, name_glob: str = "*.xlsx") -> DataFrame:
    """Workbook files of a folder selected by name pattern: source_file, source_mtime, content."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", name_glob).load(folder)
    return files.select(
        F.element_at(F.split("path", "/"), -1).alias("source_file"),
        F.col("modificationTime").cast("timestamp_ntz").alias("source_mtime"),
        "content",
    )


def attachment_workbooks(attachments: DataFrame) -> DataFrame:
    """Workbook attachments (name, content, message time) as decodable files."""
    return attachments.select(
        F.col("name").alias("source_file"), F.col("received_at").alias("source_mtime"), "content")


# Sheet names and column headers of the plant settlement workbooks.
REVENUE_SHEET = "Imbalance chart"
GENERATION_SHEET = "Settlement Volumes Chart"
LABEL_HEADER = "FlowdayAndInterval (Year > Month > Day > Hour > Minute)"
REVENUE_HEADER = "Amount - Credit Positive"
GENERATION_HEADER = "ENT_Telemetered_Output"


def _both_sheets(rows: DataFrame, *columns: str) -> DataFrame:
    """Decoded rows of the revenue and generation sheets with typed interval_label and value."""
    is_revenue, cells = F.col("sheet") == REVENUE_SHEET, F.col("cells")
    value = F.when(is_revenue, cells[REVENUE_HEADER]).otherwise(cells[GENERATION_HEADER])
    return rows.where(F.col("sheet").isin(REVENUE_SHEET, GENERATION_SHEET)).withColumns({
        "interval_label": cells[LABEL_HEADER], "value": value.cast(PRICE),
        "sheet": F.when(is_revenue, "revenue").otherwise("generation")}).select(*columns)


def settlement_sheets(decoded: DataFrame) -> DataFrame:
    """Both sheets of decoded settlement workbooks as typed rows.

    Columns: source_file, source_mtime, sheet ('revenue' or 'generation'),
    row_no, interval_label, value (decimal(18,6)). One pass takes both sheets,
    so each workbook is decoded once.
    """
    return _both_sheets(decoded, "source_file", "source_mtime", "sheet", "row_no", "interval_label", "value")


# What a settlement workbook must hold to be settled.
SETTLEMENT_LAYOUT = {REVENUE_SHEET: [LABEL_HEADER, REVENUE_HEADER], GENERATION_SHEET: [LABEL_HEADER, GENERATION_HEADER]}


def workbook_intervals(rows: DataFrame) -> DataFrame:
    """Interval rows of both sheets of scanned settlement workbooks, files with problems left out.

    ``rows`` also carries source_file, plant_id and received_at of each file.
    Columns: source_file, sheet ('revenue' or 'generation'), sheet_row,
    plant_id, interval_label, value, received_at.
    """
    whole = rows.where(F.col("problem").isNull()).withColumnRenamed("row_no", "sheet_row")
    return _both_sheets(whole, "source_file", "sheet", "sheet_row", "plant_id", "interval_label", "value", "received_at")


def report_lines(rows: DataFrame) -> DataFrame:
    """Lines of settlement report workbooks, laid out like the cleared settlement reports.

    Only a workbook's first sheet counts. Date cells hold day numbers; they
    become text like the dates that some reports write out. ``rows`` also
    carries source_file and file_mtime of each file.
    """
    cells = F.col("cells")
    return rows.where("sheet_no = 1").select(
        "source_file", "file_mtime", F.col("row_no").alias("sheet_row"),
        serial_date_text(cells["TRADE DATE"]).alias("trade_date"), cells["HUB"].alias("hub"),
        cells["PRODUCT"].alias("product"), serial_date_text(cells["STRIP"]).alias("strip"),
        cells["SETTLEMENT PRICE"].cast(PRICE).alias("settlement_price"),
        serial_date_text(cells["EXPIRATION DATE"]).alias("expiration_date"))

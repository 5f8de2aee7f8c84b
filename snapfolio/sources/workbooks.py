"""Spreadsheet workbooks (.xlsx, .xlsm) held as bytes, read into header and cell arrays.

Spark has no workbook source, so each partition's files are decoded in the Python
worker with ``zipfile`` and ``xml.etree`` inside ``mapInPandas``; files are decoded in
parallel, one task per partition of the file table. A workbook is a zip of XML parts:
the workbook part lists the sheets in order, its relationships name each sheet's part,
and cells hold inline text, shared-string indexes or numbers. Numbers keep their stored
decimal text; numbers styled as dates become ISO date text. A file that does not open
gives one row carrying the error and no cells.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The decoder runs in Python workers; shipping this module's code with the task means
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}

# Built-in number formats that show dates.
DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 27, 30, 36, 45, 46, 47, 50, 57}

SHEET_ROWS = (
    "file_id long, sheet_no int, sheet_name string, row_no long, "
    "header array<string>, cells array<string>, error string"
)

_COLUMNS = ["file_id", "sheet_no", "sheet_name", "row_no", "header", "cells", "error"]

_EXCEL_EPOCH = dt.date(1899, 12, 30)


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref or "")
    if not letters:
        return -1
    n = 0
    for ch in letters.group(0):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ElementTree.fromstring(z.read("xl/styles.xml"))
    custom = {
        int(f.get("numFmtId")): f.get("formatCode", "")
        for f in root.iter(f"{{{NS['m']}}}numFmt")
    }
    styles = set()
    xfs = root.find("m:cellXfs", NS)
    for i, xf in enumerate(xfs if xfs is not None else []):
        fid = int(xf.get("numFmtId", "0"))
        code = custom.get(fid, "").lower()
        # Quoted text, bracketed colours and conditions, and escaped characters say nothing.
        if fid in DATE_FORMAT_IDS or re.search(r"[dy]", re.sub(r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", code)):
            styles.add(i)
    return styles


def read_workbook(content: bytes) -> list[tuple[str, list[list[str | None]]]]:
    """``(sheet name, rows)`` for every sheet in workbook order; rows are cell lists."""
    z = zipfile.ZipFile(io.BytesIO(content))
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{{{NS['pr']}}}Relationship")}
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text_of(si) for si in sst.iter(f"{{{NS['m']}}}si")]
    date_styles = _date_styles(z)
    sheets = []
    for sheet in wb.iter(f"{{{NS['m']}}}sheet"):
        target = targets.get(sheet.get(f"{{{NS['r']}}}id"), "")
        part = target.lstrip("/") if target.startswith("/") else "xl/" + target
        root = ElementTree.fromstring(z.read(part))
        rows = []
        for row in root.iter(f"{{{NS['m']}}}row"):
            values: dict[int, str | None] = {}
            for pos, c in enumerate(row.iter(f"{{{NS['m']}}}c")):
                col = _column_index(c.get("r")) if c.get("r") else pos
                kind = c.get("t", "n")
                v = c.find("m:v", NS)
                if kind == "inlineStr":
                    value = _text_of(c)
                elif kind == "s" and v is not None:
                    value = shared[int(v.text)]
                elif v is None or v.text is None:
                    value = None
                elif kind == "n" and int(c.get("s", "-1")) in date_styles:
                    value = (_EXCEL_EPOCH + dt.timedelta(days=float(v.text))).isoformat()
                else:
                    value = v.text
                values[col] = value
            width = max(values) + 1 if values else 0
            rows.append([values.get(i) for i in range(width)])
        sheets.append((sheet.get("name"), rows))
    return sheets


def _sheet_rows(file_id: int, content: bytes) -> list[dict]:
    out = []
    try:
        sheets = read_workbook(content)
    except Exception as exc:
        failed = dict.fromkeys(_COLUMNS)
        failed.update(file_id=file_id, error=f"undecodable workbook: {type(exc).__name__}")
        return [failed]
    for sheet_no, (name, rows) in enumerate(sheets, start=1):
        if len(rows) < 2:
            continue
        header = rows[0]
        row_no = 0
        for cells in rows[1:]:
            if all(c is None or c == "" for c in cells):
                continue
            row_no += 1
            padded = (cells + [None] * len(header))[: len(header)]
            out.append(
                {
                    "file_id": file_id,
                    "sheet_no": sheet_no,
                    "sheet_name": name,
                    "row_no": row_no,
                    "header": header,
                    "cells": padded,
                    "error": None,
                }
            )
    return out


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for file_id, content in zip(batch["file_id"], batch["content"]):
            rows.extend(_sheet_rows(int(file_id), bytes(content)))
        out = pd.DataFrame.from_records(rows, columns=_COLUMNS)
        out["file_id"] = out["file_id"].astype("int64")
        out["sheet_no"] = out["sheet_no"].astype("Int32")
        out["row_no"] = out["row_no"].astype("Int64")
        yield out


def scan_workbooks(files: DataFrame) -> DataFrame:
    """Rows of every sheet with data in ``files`` (``file_id, content``).

    Columns :data:`SHEET_ROWS`; ``error`` is set (and the rest null) for a file that does
    not open as a workbook.
    """
    return files.select("file_id", "content").mapInPandas(_decode_batches, SHEET_ROWS).withColumn(
        "sheet_no", F.col("sheet_no").cast("int")
    )

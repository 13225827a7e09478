"""Workbook reader: the first sheet of each ``.xlsx`` file, first row as header.

Workbooks are read as binary files and decoded on the executors, one file at
a time inside ``mapInPandas``, with ``zipfile`` and ``ElementTree`` from the
standard library (an ``.xlsx`` file is a zip of XML parts). Shared and inline
strings, numbers, booleans, cached formula values and skipped cells are
handled; other sheets are ignored. One workbook must fit in one task.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ..session import ship_by_value

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n - 1


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    first = workbook.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rel_id = first.attrib[f"{_REL}id"]
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.attrib["Id"] == rel_id:
            target = rel.attrib["Target"]
            return target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
    raise ValueError("first sheet not found")


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ET.fromstring(book.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{_MAIN}t")) for si in root.iter(f"{_MAIN}si")]


def _cell_value(cell, shared: list[str]):
    kind = cell.attrib.get("t", "n")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{_MAIN}t"))
    v = cell.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return v.text == "1"
    if kind in ("str", "e"):
        return v.text
    return float(v.text)


def sheet_rows(data: bytes) -> list[list]:
    """All rows of the first sheet as lists of cell values (None for empty cells)."""
    with zipfile.ZipFile(io.BytesIO(data)) as book:
        shared = _shared_strings(book)
        sheet = ET.fromstring(book.read(_first_sheet_path(book)))
    rows = []
    for row in sheet.iter(f"{_MAIN}row"):
        values: dict[int, object] = {}
        for i, cell in enumerate(row.iter(f"{_MAIN}c")):
            ref = cell.attrib.get("r")
            values[_column_index(ref) if ref else i] = _cell_value(cell, shared)
        width = max(values) + 1 if values else 0
        rows.append([values.get(i) for i in range(width)])
    return rows


def _as_text(value):
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, float) and value.is_integer():
        return str(int(value))
    return str(value)


def _decoder(columns: dict[str, str]):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                rows = sheet_rows(bytes(content))
                if not rows:
                    continue
                header = [_as_text(h) for h in rows[0]]
                position = {name: i for i, name in enumerate(header) if name is not None}
                for row in rows[1:]:
                    record = {"path": path}
                    for name, kind in columns.items():
                        i = position.get(name)
                        value = row[i] if i is not None and i < len(row) else None
                        if kind == "double":
                            value = float(value) if isinstance(value, (int, float)) else None
                        else:
                            value = _as_text(value)
                        record[name] = value
                    out.append(record)
            yield pd.DataFrame(out, columns=["path", *columns])
    return decode


def read_xlsx(spark: SparkSession, paths: str, columns: dict[str, str]) -> DataFrame:
    """Rows of the first sheet of every workbook under ``paths``, bound by header name.

    ``columns`` maps wanted header names to ``string`` or ``double``; a
    missing header gives NULL. The result has ``path`` plus those columns.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(paths)
    schema = "path string, " + ", ".join(f"`{c}` {t}" for c, t in columns.items())
    return files.select("path", "content").mapInPandas(_decoder(columns), schema)


ship_by_value(__name__)

"""Readers of landed files and workbooks, on small bodies written by the tests."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile
from lakeledger.sources.raw import extract_sources
from lakeledger.sources.xlsx import read_xlsx

LANDED = dt.datetime(2024, 5, 1)


def _landing(spark, files):
    rows = [(path, fmt, body, LANDED) for path, fmt, body in files]
    return spark.createDataFrame(rows, "file_path string, file_format string, body string, "
                                       "landed_at timestamp_ntz")


EVENT = ("<event{attrs}><event_id>{eid}</event_id><user_id>U&amp;1</user_id>"
         "<browser/><page_visited>/a?q=1&amp;b=2</page_visited></event>")


def _workbook(rows) -> bytes:
    # A minimal workbook made up for this test: shared strings, a skipped cell,
    # a boolean, a cached formula value, and a second sheet that must be ignored.
    sheet = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
             "<sheetData>" + rows + "</sheetData></worksheet>")
    book = io.BytesIO()
    with zipfile.ZipFile(book, "w") as z:
        z.writestr("xl/workbook.xml",
                   '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   '<sheets><sheet name="s" sheetId="1" r:id="rId9"/>'
                   '<sheet name="o" sheetId="2" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="w" Target="worksheets/other.xml"/>'
                   '<Relationship Id="rId9" Type="w" Target="worksheets/first.xml"/>'
                   '</Relationships>')
        z.writestr("xl/sharedStrings.xml",
                   '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                   "<si><t>product_id</t></si><si><t>cost</t></si><si><t>Café</t></si></sst>")
        z.writestr("xl/worksheets/first.xml", sheet)
        z.writestr("xl/worksheets/other.xml", sheet.replace("P1", "WRONG"))
    return book.getvalue()


def test_xlsx_first_sheet(spark, scratch):
    rows = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
            '<c r="C1" t="inlineStr"><is><t>name</t></is></c></row>'
            '<row r="2"><c r="A2" t="inlineStr"><is><t>P1</t></is></c><c r="B2"><v>2.5</v></c>'
            '<c r="C2" t="s"><v>2</v></c></row>'
            '<row r="3"><c r="A3" t="str"><f>X</f><v>P2</v></c>'
            '<c r="C3" t="b"><v>1</v></c></row>')
    with open(os.path.join(scratch, "book.xlsx"), "wb") as f:
        f.write(_workbook(rows))
    got = read_xlsx(spark, scratch, {"product_id": "string", "name": "string",
                                     "cost": "double", "absent": "string"})
    assert sorted((r.product_id, r.name, r.cost, r.absent) for r in got.collect()) == [
        ("P1", "Café", 2.5, None), ("P2", "True", None, None)]


def test_extract_sources_reports_missing(spark, tiny, scratch):
    counts = {r.dataset: (r.rows, r.files) for r in extract_sources(spark, tiny).collect()}
    assert counts["orders"][0] == spark.read.parquet(f"{tiny}/raw_orders.parquet").count()
    empty = {r.dataset: (r.rows, r.files) for r in extract_sources(spark, scratch).collect()}
    assert empty == {name: (0, 0) for name in counts}

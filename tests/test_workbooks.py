"""Workbook decoding on a small hand-made .xlsx (invented content)."""

import datetime as dt
import io
import zipfile

from pyspark.sql import types as T

from gridledger.sources.workbooks import decode_workbooks, sheet_rows, typed_sheet

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def _xlsx() -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook {NS} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   '<sheets><sheet name="Prices" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId7" Type="worksheet" Target="worksheets/data.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml",
                   f'<sst {NS}><si><t>hub</t></si><si><t>price</t></si><si><t>flag</t></si>'
                   '<si><r><t>AD </t></r><r><t>Hub</t></r></si></sst>')
        z.writestr("xl/worksheets/data.xml",
                   f'<worksheet {NS}><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
                   '<row r="2"><c r="A2" t="s"><v>3</v></c><c r="B2"><f>1+1</f><v>12.5</v></c><c r="C2" t="b"><v>1</v></c></row>'
                   '<row r="4"><c r="C4" t="b"><v>0</v></c></row>'
                   '<row r="5"><c r="A5" t="inlineStr"><is><t>x &amp; y</t></is></c><c r="B5"><v>-3</v></c></row>'
                   '</sheetData></worksheet>')
    return buf.getvalue()


def test_sheet_rows_reads_shared_inline_sparse_and_cached_values():
    rows = list(sheet_rows(_xlsx()))
    assert rows == [
        ("Prices", 1, ["hub", "price", "flag"]),
        ("Prices", 2, ["AD Hub", "12.5", "true"]),
        ("Prices", 4, [None, None, "false"]),
        ("Prices", 5, ["x & y", "-3"]),
    ]


def test_decode_and_type_in_spark(spark):
    files = spark.createDataFrame([("book.xlsx", dt.datetime(2024, 1, 2, 3, 4), bytearray(_xlsx()))],
                                  "source_file string, source_mtime timestamp_ntz, content binary")
    decoded = decode_workbooks(files)
    typed = typed_sheet(decoded, "Prices", {"hub": ("hub", T.StringType()), "price": ("price", T.DecimalType(18, 6)),
                                            "flag": ("flag", T.BooleanType())})
    got = sorted((r.row_no, r.hub, None if r.price is None else float(r.price), r.flag) for r in typed.collect())
    assert got == [(2, "AD Hub", 12.5, True), (4, None, None, False), (5, "x & y", -3.0, None)]


def test_both_sheets_come_from_one_decoding(spark):
    from gridledger.sources.workbooks import settlement_sheets
    files = spark.createDataFrame([], "source_file string, source_mtime timestamp_ntz, content binary")
    plan = settlement_sheets(decode_workbooks(files))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow decode(") == 1

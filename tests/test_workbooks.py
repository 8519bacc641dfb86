"""Workbook parsing on small .xlsx files built here (made-up staff rows)."""

import io
import tracemalloc
import zipfile
from xml.sax.saxutils import escape

from tideline.sources import workbooks as X

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def cell(ref, value):
    if value is None:
        return ""
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'


def sheet(rows):
    body = []
    for row_no, cells in rows:
        xml = "".join(cell(f"{chr(65 + i)}{row_no}", v) for i, v in enumerate(cells))
        body.append(f'<row r="{row_no}">{xml}</row>')
    return (f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{MAIN}"><sheetData>'
            + "".join(body) + "</sheetData></worksheet>")


def workbook(first, second=None, shared=None):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        sheets = '<sheet name="staff" sheetId="1" r:id="rId1"/>'
        rels = ('<Relationship Id="rId1" Type="x" Target="worksheets/sheet1.xml"/>')
        if second is not None:
            sheets += '<sheet name="summary" sheetId="2" r:id="rId2"/>'
            rels += '<Relationship Id="rId2" Type="x" Target="worksheets/sheet2.xml"/>'
            z.writestr("xl/worksheets/sheet2.xml", sheet(second))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">'
                   f"<sheets>{sheets}</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   f'relationships">{rels}</Relationships>')
        if shared is not None:
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{shared}</sst>')
        z.writestr("xl/worksheets/sheet1.xml", first if isinstance(first, str) else sheet(first))
    return buf.getvalue()


def files(spark):
    good = workbook([(1, ["emp_no", "full_name", "dept", "hired_on", "salary", "phone"]),
                     (2, [17.0, "Ann Example", "Ops", "2020-01-01", 4321.57, "+00 1"]),
                     (4, ["18", None, "ops", "2021-02-02", "100", None])],
                    second=[(1, ["total"]), (2, [2])])
    odd = workbook([(1, ["Emp No", " full_name ", "full_name", "dept", "note"]),
                    (2, ["1", "left", "right", "R&D", "x", "beyond width"])])
    return spark.createDataFrame([("good.xlsx", bytearray(good)), ("odd.xlsx", bytearray(odd))],
                                 "path string, content binary")


def test_documents_follow_header_cells(spark):
    docs = {(r["path"], r["row_no"]): dict(r["doc"])
            for r in X.documents(X.read_sheet_rows(files(spark))).collect()}
    assert set(docs) == {("good.xlsx", 2), ("good.xlsx", 4), ("odd.xlsx", 2)}
    assert docs[("good.xlsx", 2)]["emp_no"] == "17.0"
    assert docs[("good.xlsx", 2)]["salary"] == "4321.57"
    assert docs[("good.xlsx", 4)]["full_name"] is None and docs[("good.xlsx", 4)]["phone"] is None
    # The rightmost of two equal names wins; cells beyond the header are ignored.
    assert docs[("odd.xlsx", 2)] == {"Emp No": "1", " full_name ": "left",
                                     "full_name": "right", "dept": "R&D", "note": "x"}


def test_header_check_flags_unexpected_headers(spark):
    got = {r["path"]: r for r in X.header_check(X.read_sheet_rows(files(spark))).collect()}
    assert got["good.xlsx"]["expected"] and got["good.xlsx"]["data_rows"] == 2
    assert got["good.xlsx"]["repeated"] == []
    assert not got["odd.xlsx"]["expected"] and got["odd.xlsx"]["width"] == 5
    assert got["odd.xlsx"]["header"][1] == " full_name "


def test_fixed_columns_use_exact_names(spark):
    docs = X.documents(X.read_sheet_rows(files(spark)))
    rows = {(r["path"], r["row_no"]): r for r in
            X.fixed_columns(docs, ["emp_no", "full_name", "dept"]).collect()}
    assert rows[("odd.xlsx", 2)]["emp_no"] is None
    assert rows[("odd.xlsx", 2)]["full_name"] == "right"
    assert rows[("good.xlsx", 2)]["dept"] == "Ops"


def test_broken_upload_is_reported(spark):
    df = spark.createDataFrame([("bad.xlsx", bytearray(b"not a zip"))], "path string, content binary")
    rows = X.read_sheet_rows(df).collect()
    assert len(rows) == 1 and rows[0]["error"].startswith("BadZipFile")


def test_every_file_has_a_header_check(spark):
    # Made-up uploads: an empty sheet, a cut-off file and a sheet that ends too early.
    whole = workbook([(1, ["emp_no"]), (2, ["1"])])
    uploads = {"empty": workbook([]), "cut": whole[:200], "torn": workbook(sheet([(1, ["a"]), (2, ["b"])])[:-20]), "whole": whole}
    df = spark.createDataFrame([(p, bytearray(c)) for p, c in uploads.items()], "path string, content binary")
    rows = X.read_sheet_rows(df)
    got = {r["path"]: (r["header"], r["width"], r["repeated"], r["data_rows"], r["expected"]) for r in X.header_check(rows).collect()}
    nothing = ([], 0, [], 0, False)
    assert got == {"empty": nothing, "cut": nothing, "torn": nothing, "whole": (["emp_no"], 1, [], 1, False)}
    assert {r["path"] for r in rows.filter("error is not null").collect()} == {"cut", "torn"}
    assert [r["path"] for r in X.documents(rows).collect()] == ["whole"]


def test_phonetic_guides_are_no_cell_text():
    shared = ('<si><t>plain</t></si><si><r><t>two </t></r><r><t>runs</t></r></si>'
              '<si><t>emp</t><rPh sb="0" eb="1"><t>reading</t></rPh></si>')
    cells = "".join(f'<c t="s"><v>{i}</v></c>' for i in range(3))
    first = f'<worksheet xmlns="{MAIN}"><sheetData><row>{cells}</row></sheetData></worksheet>'
    assert list(X.sheet_rows(workbook(first, shared=shared))) == [(1, ["plain", "two runs", "emp"])]


def test_memory_stays_flat_for_a_long_sheet():
    def peak(n):
        content = workbook([(i, [i, "text"]) for i in range(1, n + 1)])
        tracemalloc.start()
        assert sum(1 for _ in X.sheet_rows(content)) == n
        top = tracemalloc.get_traced_memory()[1] - len(content)
        tracemalloc.stop()
        return top

    assert peak(40_000) < 1.5 * peak(4_000) + 200_000

"""Workbook jobs on the real uploads against an independent minidom parse."""

import io
import re
import zipfile
from xml.dom import minidom

import pyarrow.parquet as pq
import pytest

from compare import data_dir
from tideline.plans import stores

EXPECTED = ["emp_no", "full_name", "dept", "hired_on", "salary", "phone"]


def text_of(node):
    return "".join(t.firstChild.data if t.firstChild else ""
                   for t in node.getElementsByTagName("t"))


def first_sheet(content):
    z = zipfile.ZipFile(io.BytesIO(content))
    book = minidom.parseString(z.read("xl/workbook.xml"))
    rid = book.getElementsByTagName("sheet")[0].getAttribute("r:id")
    rels = minidom.parseString(z.read("xl/_rels/workbook.xml.rels"))
    target = [r.getAttribute("Target") for r in rels.getElementsByTagName("Relationship")
              if r.getAttribute("Id") == rid][0]
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        shared = [text_of(si) for si in
                  minidom.parseString(z.read("xl/sharedStrings.xml")).getElementsByTagName("si")]
    sheet = minidom.parseString(z.read("xl/" + target.lstrip("/").removeprefix("xl/")))
    rows = []
    for row in sheet.getElementsByTagName("row"):
        cells = {}
        for c in row.getElementsByTagName("c"):
            letters = re.match(r"[A-Z]+", c.getAttribute("r")).group(0)
            col = 0
            for ch in letters:
                col = col * 26 + ord(ch) - 64
            kind = c.getAttribute("t")
            if kind == "inlineStr":
                value = text_of(c)
            else:
                v = c.getElementsByTagName("v")
                value = (v[0].firstChild.data if v and v[0].firstChild else None)
                if kind == "s" and value is not None:
                    value = shared[int(value)]
            cells[col - 1] = value
        rows.append((int(row.getAttribute("r")), cells))
    return rows


def model(sf):
    files = pq.read_table(f"{data_dir(sf)}/workbook_files.parquet").to_pylist()
    docs, headers = {}, {}
    for f in files:
        rows = first_sheet(f["content"])
        head_no, head_cells = rows[0]
        width = max(head_cells) + 1
        header = [head_cells.get(i) for i in range(width)]
        headers[f["path"]] = (header, len(rows) - 1)
        for row_no, cells in rows[1:]:
            doc = {}
            for i, name in enumerate(header):
                if name is not None:
                    doc[name] = cells.get(i)
            docs[(f["path"], row_no)] = doc
    return docs, headers


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_workbook_jobs_match_independent_parse(spark, sf):
    docs, headers = model(sf)
    got = {(r["path"], r["row_no"]): dict(r["doc"])
           for r in stores.workbook_import_to_index(spark, data_dir(sf)).collect()}
    assert got == docs
    rows = {(r["path"], r["row_no"]): [r[c] for c in EXPECTED]
            for r in stores.workbook_rows_table(spark, data_dir(sf)).collect()}
    assert rows == {k: [d.get(c) for c in EXPECTED] for k, d in docs.items()}
    checks = {r["path"]: r for r in stores.workbook_header_check(spark, data_dir(sf)).collect()}
    for path, (header, data_rows) in headers.items():
        r = checks[path]
        assert r["header"] == header and r["width"] == len(header)
        assert r["data_rows"] == data_rows
        assert r["expected"] == (header == EXPECTED)
        repeated = [h for i, h in enumerate(header) if header.count(h) > 1 and header.index(h) == i]
        assert r["repeated"] == repeated

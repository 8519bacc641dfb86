"""Uploaded ``.xlsx`` workbooks: first-sheet rows, headers and documents.

Files arrive as a binary file listing (``path, content``), for example from
``spark.read.format("binaryFile")``.  Each file is parsed inside
``mapInPandas`` with the standard library (a workbook is a zip of XML parts),
so files are parsed in parallel across tasks and only cell text leaves the
parser.  Everything after the parse (headers, documents, fixed columns) is
plain DataFrame work.
"""

from __future__ import annotations

import io
import itertools
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator
from xml.parsers import expat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")

#: Sheet rows handed to Spark at a time.
BATCH_ROWS = 5_000
SHEET_ROWS = ("path string, row_no int, cells array<string>, header array<string>, header_row int, "
              "error string")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    first = book.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rid = first.get(f"{_REL}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    raise ValueError("first sheet not found")


def _elements(part, tag: str) -> Iterator[ET.Element]:
    """Each finished ``tag`` of an XML part; what was read before it is let go."""
    parents = []
    for event, element in ET.iterparse(part, events=("start", "end")):
        if event == "start":
            parents.append(element)
            continue
        parents.pop()
        if element.tag == tag:
            yield element
            parents[-1].clear()


def _text(item: ET.Element) -> str:
    """Text of a string item: plain or in runs, without phonetic guides."""
    return "".join(t.text or "" for t in itertools.chain(item.findall(f"{_MAIN}t"), item.findall(f"{_MAIN}r/{_MAIN}t")))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    with z.open("xl/sharedStrings.xml") as part:
        return [_text(si) for si in _elements(part, f"{_MAIN}si")]


def _cell_text(c: ET.Element, shared: list[str]) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        item = c.find(f"{_MAIN}is")
        return "" if item is None else _text(item)
    v = c.find(f"{_MAIN}v")
    if v is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    # Numbers, booleans and formula strings keep their stored text.
    return v.text if v.text is not None else ""


def sheet_rows(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """Rows present in the first sheet: (1-based row number, cell texts).

    Cells are placed by their reference (``C7`` is column 2), so a missing
    cell is None; rows absent from the file are absent here.  Rows are read one by
    one, after a pass that finds out whether the sheet is whole; of a workbook,
    only its shared texts lie in memory.
    """
    z = zipfile.ZipFile(io.BytesIO(content))
    path = _first_sheet_path(z)
    with z.open(path) as part:
        expat.ParserCreate().ParseFile(part)
    shared = _shared_strings(z)
    next_row = 1
    with z.open(path) as part:
        for row in _elements(part, f"{_MAIN}row"):
            r = row.get("r")
            row_no = int(r) if r else next_row
            next_row = row_no + 1
            cells: dict[int, str | None] = {}
            next_col = 0
            for c in row.findall(f"{_MAIN}c"):
                ref = c.get("r")
                m = _CELL_REF.match(ref) if ref else None
                col = _column_index(m.group(1)) if m else next_col
                next_col = col + 1
                cells[col] = _cell_text(c, shared)
            width = max(cells) + 1 if cells else 0
            yield row_no, [cells.get(i) for i in range(width)]


def _file_rows(path: str, content: bytes) -> Iterator[tuple]:
    head_no, head = None, None
    try:
        for row_no, cells in sheet_rows(bytes(content)):
            if head_no is None:
                head_no, head = row_no, cells
            yield path, row_no, cells, head, head_no, None
        if head_no is None:
            yield path, None, None, None, None, None
    except Exception as exc:  # a broken upload is reported, not fatal
        yield path, None, None, head, head_no, f"{type(exc).__name__}: {exc}"


def _parse_files(batches):
    import pandas as pd
    columns = ["path", "row_no", "cells", "header", "header_row", "error"]
    for pdf in batches:
        rows = itertools.chain.from_iterable(map(_file_rows, pdf["path"], pdf["content"]))
        while out := list(itertools.islice(rows, BATCH_ROWS)):
            frame = pd.DataFrame(out, columns=columns)
            yield frame.astype({"row_no": "Int32", "header_row": "Int32"})


def read_sheet_rows(files: DataFrame) -> DataFrame:
    """One row per sheet row present: path, row_no, cells (and parse errors).

    An empty sheet gives one row without ``row_no``, and so does a file that can't be
    read, with its ``error``.

    Each row carries its file's header (the first row present) and the header's
    row number, so what follows needs neither a second parse nor a join.
    """
    return files.select("path", "content").mapInPandas(_parse_files, SHEET_ROWS)


def read_workbooks(spark: SparkSession, glob: str) -> DataFrame:
    """Sheet rows of the ``.xlsx`` files matching ``glob``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(glob)
    return read_sheet_rows(files)


def documents(rows: DataFrame) -> DataFrame:
    """One document per data row: path, row_no and a field-name -> text map.

    Header cells give the names as stored; cells right of the header width
    are ignored, a missing cell is null and, when two header cells share a
    name, the rightmost column wins.  Header cells that are missing name no
    field.
    """
    data = rows.filter(F.col("row_no") > F.col("header_row"))
    pairs = F.arrays_zip(F.col("header").alias("name"),
                         F.slice(F.concat(F.col("cells"),
                                          F.array_repeat(F.lit(None).cast("string"),
                                                         F.size("header"))),
                                 1, F.size("header")).alias("value"))
    named = F.filter(pairs, lambda p: p["name"].isNotNull())
    doc = F.map_from_entries(named)
    return data.select("path", "row_no", doc.alias("doc"))


EXPECTED_HEADER = ["emp_no", "full_name", "dept", "hired_on", "salary", "phone"]


def header_check(rows: DataFrame, expected: list[str] = EXPECTED_HEADER) -> DataFrame:
    """Per file: header, width, repeated names, data rows and whether it is expected.

    Empty sheets and files that can't be read have an empty header.
    """
    nameless = F.array().cast("array<string>")
    files = (rows.groupBy("path")
             .agg(F.coalesce(F.first("header", ignorenulls=True), nameless).alias("header"),
                  F.count(F.when(F.col("row_no") > F.col("header_row"), 1)).alias("data_rows")))
    h = F.col("header")
    repeated = F.filter(F.array_distinct(h),
                        lambda x: F.size(F.filter(h, lambda y: y == x)) > 1)
    want = F.array(*[F.lit(c) for c in expected])
    return (files
            .select("path", h.alias("header"), F.size(h).alias("width"),
                    repeated.alias("repeated"), F.col("data_rows").cast("long"),
                    (F.coalesce(h == want, F.lit(False))).alias("expected")))


def fixed_columns(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Documents as a table with ``columns``: exact field names, else null."""
    return docs.select("path", "row_no",
                       *[F.try_element_at(F.col("doc"), F.lit(c)).alias(c) for c in columns])

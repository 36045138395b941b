"""Spreadsheet workbooks (XLSX) as a many-file source.

A workbook is a zip archive of XML parts; it cannot be split, so each file is
decoded by one task, and files are spread over the cluster.  Decoding uses the
standard library only (zip and XML): shared strings, inline strings, numbers
and booleans; cells left out of a row are simply absent; a sheet can be chosen
by name, else the first sheet is read.

The result is one row per cell below the header row: file_name, sheet, line
(1-based data row), column (the header cell's text above it) and text.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CELL_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("sheet", T.StringType()),
    T.StructField("line", T.IntegerType()), T.StructField("column", T.StringType()),
    T.StructField("text", T.StringType())])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def _column_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    index = 0
    for ch in letters.upper():
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _cells(content: bytes, sheet: str | None):
    """(sheet name, rows) of one workbook; rows map column index -> text."""
    import io
    import xml.etree.ElementTree as ET
    import zipfile

    with zipfile.ZipFile(io.BytesIO(content)) as z:
        book = ET.fromstring(z.read("xl/workbook.xml"))
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG}Relationship")}
        sheets = [(s.get("name"), s.get(f"{_REL}id")) for s in book.iter(f"{_MAIN}sheet")]
        chosen = next(((n, i) for n, i in sheets if sheet is None or n == sheet), None)
        if chosen is None:
            return None, []
        target = targets[chosen[1]].lstrip("/")
        target = target if target.startswith("xl/") else "xl/" + target
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{_MAIN}si"):
                shared.append("".join(t.text or "" for t in si.iter(f"{_MAIN}t")))
        rows = []
        for row in ET.fromstring(z.read(target)).iter(f"{_MAIN}row"):
            values = {}
            for pos, c in enumerate(row.iter(f"{_MAIN}c")):
                ref = c.get("r")
                idx = _column_index(ref) if ref else pos
                kind = c.get("t", "n")
                v = c.find(f"{_MAIN}v")
                if kind == "s" and v is not None:
                    values[idx] = shared[int(v.text)]
                elif kind == "inlineStr":
                    values[idx] = "".join(t.text or "" for t in c.iter(f"{_MAIN}t"))
                elif kind == "b" and v is not None:
                    values[idx] = "TRUE" if v.text == "1" else "FALSE"
                elif v is not None:
                    values[idx] = v.text or ""
            rows.append(values)
        return chosen[0], rows


def _decode(sheet: str | None):
    def run(batches):
        for rb in batches:
            out = {f.name: [] for f in CELL_SCHEMA.fields}
            for path, content in zip(rb.column("path").to_pylist(), rb.column("content").to_pylist()):
                name = path.rsplit("/", 1)[-1]
                sheet_name, rows = _cells(content, sheet)
                if not rows:
                    continue
                header = rows[0]
                for line, values in enumerate(rows[1:], start=1):
                    for idx, column in header.items():
                        out["file_name"].append(name)
                        out["sheet"].append(sheet_name)
                        out["line"].append(line)
                        out["column"].append(column)
                        out["text"].append(values.get(idx))
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
                [("file_name", pa.string()), ("sheet", pa.string()), ("line", pa.int32()),
                 ("column", pa.string()), ("text", pa.string())]))

    return run


def read_workbooks(spark: SparkSession, path: str, sheet: str | None = None,
                   glob: str = "*.xlsx") -> DataFrame:
    """Cells of one sheet of every workbook under ``path`` (recursively)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    return files.mapInArrow(_decode(sheet), CELL_SCHEMA)


"""Unit registry workbooks: decode spreadsheet files on executors, bind columns by header.

A workbook is a zip of XML parts.  Each file is decoded by one task
(``binaryFile`` + ``mapInArrow``) with ``zipfile`` and ``xml``: the first sheet
whose name is in the accepted list is read, shared and inline strings are
resolved, and every row becomes an array of cell texts placed by column
letter.  A workbook with no accepted sheet yields one problem row instead of
data.  The first row of the sheet is its header; columns are bound by the
published header names and kept as text.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Sheet names that hold the registry, in order of preference.
REGISTRY_SHEETS = ("Generators and Scheduled Loads", "PU and Scheduled Loads")

# Published registry headers and the column names the library uses for them.
REGISTRY_HEADERS = {
    "Participant": "participant",
    "Station Name": "station_name",
    "Region": "region",
    "Dispatch Type": "dispatch_type",
    "Category": "category",
    "Classification": "classification",
    "Fuel Source - Primary": "fuel_source_primary",
    "Fuel Source - Descriptor": "fuel_source_descriptor",
    "Technology Type - Primary": "technology_type_primary",
    "Technology Type - Descriptor": "technology_type_descriptor",
    "Aggregation": "aggregation",
    "DUID": "duid",
    "Reg Cap generation (MW)": "reg_cap_mw",
    "Max Cap generation (MW)": "max_cap_mw",
}

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_ROWS_SCHEMA = pa.schema([("file_path", pa.string()), ("sheet", pa.string()),
                          ("row_no", pa.int64()), ("cells", pa.list_(pa.string())),
                          ("problem", pa.string())])
ROWS_SCHEMA = ("file_path string, sheet string, row_no bigint, cells array<string>, "
               "problem string")


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _sheet_rows(path: str, content: bytes, sheets: Sequence[str]) -> pa.RecordBatch:
    out: dict[str, list] = {n: [] for n in _ROWS_SCHEMA.names}
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
        rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
        by_name = {s.get("name"): targets[s.get(f"{{{_NS['r']}}}id")]
                   for s in workbook.find("m:sheets", _NS).findall("m:sheet", _NS)}
        chosen = next((s for s in sheets if s in by_name), None)
        if chosen is None:
            for name, value in (("file_path", path), ("sheet", None), ("row_no", None),
                                ("cells", None), ("problem", "no registry sheet")):
                out[name].append(value)
            return pa.RecordBatch.from_pydict(out, schema=_ROWS_SCHEMA)
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            strings = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in strings.findall("m:si", _NS)]
        target = by_name[chosen].lstrip("/")
        sheet = ElementTree.fromstring(book.read(target if target.startswith("xl/")
                                                 else f"xl/{target}"))
        for row in sheet.find("m:sheetData", _NS).findall("m:row", _NS):
            cells: dict[int, str | None] = {}
            for c in row.findall("m:c", _NS):
                kind, value = c.get("t"), c.find("m:v", _NS)
                if kind == "s" and value is not None:
                    text = shared[int(value.text)]
                elif kind == "inlineStr":
                    text = _text(c)
                else:
                    text = value.text if value is not None else None
                cells[_column_index(c.get("r"))] = text
            width = max(cells) + 1 if cells else 0
            out["file_path"].append(path)
            out["sheet"].append(chosen)
            out["row_no"].append(int(row.get("r")))
            out["cells"].append([cells.get(i) for i in range(width)])
            out["problem"].append(None)
    return pa.RecordBatch.from_pydict(out, schema=_ROWS_SCHEMA)


def workbook_rows(spark: SparkSession, path: str | Sequence[str],
                  sheets: Sequence[str] = REGISTRY_SHEETS, pattern: str = "*.xlsx") -> DataFrame:
    """Every row of the first accepted sheet of each workbook, or a problem row."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", True)
             .load(path if isinstance(path, str) else list(path)).select("path", "content"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p, content in zip(batch.column("path").to_pylist(),
                                  batch.column("content").to_pylist()):
                yield _sheet_rows(p, content, sheets)

    return files.mapInArrow(decode, ROWS_SCHEMA)


def read_registry_workbooks(spark: SparkSession, path: str | Sequence[str],
                            headers: dict[str, str] = REGISTRY_HEADERS) -> DataFrame:
    """Registry rows as text columns named by ``headers``, with their workbook path.

    Each workbook's first row is its header; a header a workbook lacks gives
    NULL.  Workbooks without an accepted sheet are left out (see
    ``registry_problems``).
    """
    rows = workbook_rows(spark, path).where(F.col("problem").isNull())
    first = rows.groupBy("file_path").agg(F.min("row_no").alias("_header_row"))
    header = rows.join(first.withColumnRenamed("_header_row", "row_no"),
                       ["file_path", "row_no"], "left_semi").select(
        "file_path", F.transform("cells", lambda x: F.trim(x)).alias("_header"))
    data = rows.join(first, "file_path").where(F.col("row_no") > F.col("_header_row")) \
        .join(header, "file_path")
    cols = []
    for published, name in headers.items():
        pos = F.array_position(F.col("_header"), published)
        cols.append(F.when(pos > 0, F.try_element_at(F.col("cells"), pos.cast("int"))).alias(name))
    return data.select(*cols, "file_path")


def registry_problems(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Workbooks that hold no accepted registry sheet."""
    return workbook_rows(spark, path).where(F.col("problem").isNotNull()).select(
        "file_path", "problem")

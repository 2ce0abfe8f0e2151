"""Reading a folder of single-sheet Excel workbooks (.xlsx) into one table.

Spark lists the folder with the ``binaryFile`` source, so each workbook is
one row holding its bytes and the files spread over tasks. Inside a task the
workbook's first sheet is read with the standard library (an .xlsx file is
a zip of XML parts). Row 1 holds the headers; each later row becomes a table
row. Columns are matched to the declared schema by header name, text is
kept verbatim, an empty cell is NULL, and integer columns accept whole
numbers written as ``3`` or ``3.0``.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType, StringType, StructType

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
# Full names of the elements read for every cell: found directly, where a prefixed
# path would be resolved again on each lookup.
_ROW, _CELL, _VALUE, _INLINE, _TEXT = (f"{{{_NS['m']}}}{name}" for name in ("row", "c", "v", "is", "t"))
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text(node) -> str:
    return "".join([t.text or "" for t in node.iter(_TEXT)])


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    first = workbook.find("m:sheets/m:sheet", _NS)
    rid = first.get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("workbook has no first sheet")


def first_sheet_rows(content: bytes) -> list[list[str | None]]:
    """The cell texts of the first sheet, row by row (missing cells NULL)."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in book.namelist():
            strings = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in strings.findall("m:si", _NS)]
        sheet = ElementTree.fromstring(book.read(_first_sheet_path(book)))
    rows: list[list[str | None]] = []
    for row in sheet.iter(_ROW):
        cells: dict[int, str | None] = {}
        for pos, cell in enumerate(row.findall(_CELL)):
            ref = cell.get("r")
            idx = _column_index(ref) if ref else pos
            kind = cell.get("t")
            if kind == "inlineStr":
                node = cell.find(_INLINE)
                cells[idx] = _text(node) if node is not None else None
                continue
            value = cell.findtext(_VALUE) or None
            cells[idx] = shared[int(value)] if kind == "s" and value else value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _whole(text: str) -> int:
    number = Decimal(text)
    if number != number.to_integral_value():
        raise ValueError("not a whole number")
    return int(number)


# How the text of a cell becomes a value, and the type it gets. Whole numbers never
# pass through a float, which would change large ones.
_VALUES = {
    LongType(): (_whole, pa.int64()),
    IntegerType(): (_whole, pa.int32()),
    DoubleType(): (float, pa.float64()),
    StringType(): (str, pa.string()),
}


def _typed(name: str, cells: list[str | None], dtype: DataType) -> pa.Array:
    """The cells of one column, exactly as they stand; a value that doesn't fit the type raises."""
    if dtype not in _VALUES:
        raise TypeError(f"workbook column {name!r} can't have the type {dtype.simpleString()}")
    convert, kind = _VALUES[dtype]
    values = []
    for row, cell in enumerate(cells, 2):
        try:
            values.append(None if cell is None else convert(cell))
        except (ValueError, ArithmeticError) as error:
            raise ValueError(f"workbook column {name!r}, row {row}: {cell!r} is no {dtype.simpleString()}") from error
    return pa.array(values, kind)


def workbooks_to_rows(schema: StructType):
    """A ``mapInArrow`` function from workbook contents to typed rows."""
    names = [f.name for f in schema.fields]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = first_sheet_rows(content.as_py())
                if not rows:
                    continue
                if absent := [name for name in names if name not in rows[0]]:
                    raise ValueError(f"workbook lacks the columns {absent}")
                places = [rows[0].index(name) for name in names]
                cells = ([row[at] if at < len(row) else None for row in rows[1:]] for at in places)
                yield pa.RecordBatch.from_arrays([_typed(f.name, c, f.dataType) for f, c in zip(schema.fields, cells)], names=names)

    return parse


def read_workbook_folder(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The union of the first sheets of every .xlsx file in ``folder``.

    Empty cells become NULL. A sheet without one of the declared columns, or
    with a value that doesn't fit its column's type, is an error.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
    return files.select("content").mapInArrow(workbooks_to_rows(schema), schema)


def write_table(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)

"""Timetable sheets landed as OpenDocument spreadsheets (``.ods``), many workbooks at once.

Each workbook is one binary file read by one task (``binaryFile`` source);
its ``content.xml`` is parsed incrementally on the executor and every sheet
row becomes one ``(feed_id, sheet, row_no, cells)`` row. Repeated rows and
cells (``number-rows-repeated``, ``number-columns-repeated``) are expanded;
empty rows and trailing empty cells are dropped. Scale comes from many
workbooks; a sheet is turned into a typed table with :func:`sheet_table`.
"""

from __future__ import annotations

import io
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from anden.session import ship_package

_TABLE = "urn:oasis:names:tc:opendocument:xmlns:table:1.0"
_OFFICE = "urn:oasis:names:tc:opendocument:xmlns:office:1.0"
_TEXT = "urn:oasis:names:tc:opendocument:xmlns:text:1.0"

ROW_SCHEMA = StructType([
    StructField("path", StringType()), StructField("sheet", StringType()),
    StructField("row_no", IntegerType()), StructField("cells", ArrayType(StringType())),
])


def _cell_text(cell) -> str | None:
    value_type = cell.get(f"{{{_OFFICE}}}value-type")
    if value_type in ("float", "percentage", "currency"):
        return cell.get(f"{{{_OFFICE}}}value")
    if value_type in ("date", "time", "boolean"):
        return cell.get(f"{{{_OFFICE}}}{value_type}-value")
    paragraphs = []
    for p in cell.iter(f"{{{_TEXT}}}p"):
        parts = [p.text or ""]
        for child in p:
            if child.tag == f"{{{_TEXT}}}s":
                parts.append(" " * int(child.get(f"{{{_TEXT}}}c", "1")))
            elif child.tag == f"{{{_TEXT}}}tab":
                parts.append("\t")
            elif child.tag == f"{{{_TEXT}}}line-break":
                parts.append("\n")
            else:
                parts.append("".join(child.itertext()))
            parts.append(child.tail or "")
        paragraphs.append("".join(parts))
    return "\n".join(paragraphs) if paragraphs else None


def workbook_rows(path: str, content: bytes):
    """Yields ``(path, sheet, row_no, cells)`` for every non-empty row of one workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf, zf.open("content.xml") as xml:
        sheet, row_no = None, 0
        for event, elem in ET.iterparse(xml, events=("start", "end")):
            if event == "start" and elem.tag == f"{{{_TABLE}}}table":
                sheet, row_no = elem.get(f"{{{_TABLE}}}name"), 0
            elif event == "end" and elem.tag == f"{{{_TABLE}}}table-row":
                repeat = int(elem.get(f"{{{_TABLE}}}number-rows-repeated", "1"))
                cells = []
                for cell in elem:
                    if cell.tag not in (f"{{{_TABLE}}}table-cell", f"{{{_TABLE}}}covered-table-cell"):
                        continue
                    n = int(cell.get(f"{{{_TABLE}}}number-columns-repeated", "1"))
                    cells.extend([_cell_text(cell)] * n)
                while cells and cells[-1] in (None, ""):
                    cells.pop()
                if cells:
                    for k in range(repeat):
                        yield path, sheet, row_no + k + 1, cells
                row_no += repeat
                elem.clear()
            elif event == "end" and elem.tag == f"{{{_TABLE}}}table":
                elem.clear()


def _parse_batches(batches):
    for batch in batches:
        rows = [r for path, content in zip(batch["path"], batch["content"]) for r in workbook_rows(path, content)]
        yield pd.DataFrame(rows, columns=["path", "sheet", "row_no", "cells"])


def read_workbooks(spark: SparkSession, paths, feed_pattern: str = r"([^/]+)\.ods$") -> DataFrame:
    """``(feed_id, sheet, row_no, cells)`` for every row of every sheet of the workbooks."""
    ship_package(spark)
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    rows = files.mapInPandas(_parse_batches, ROW_SCHEMA)
    return rows.select(F.regexp_extract("path", feed_pattern, 1).alias("feed_id"), "sheet", "row_no", "cells")


def sheet_table(rows: DataFrame, sheet: str, schema: StructType, header: bool = True) -> DataFrame:
    """One sheet as a typed table, columns by position; the header row is dropped."""
    picked = rows.where(F.col("sheet") == sheet)
    if header:
        picked = picked.where(F.col("row_no") > 1)
    cols = []
    for i, field in enumerate(schema.fields):
        text = F.try_element_at("cells", F.lit(i + 1))
        text = F.when(text != "", text)
        cols.append((text if isinstance(field.dataType, StringType) else text.try_cast(field.dataType)).alias(field.name))
    return picked.select("feed_id", *cols)

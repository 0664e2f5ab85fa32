"""Workbook files: decode the first sheet of ``.xlsx`` files, and export groups as workbooks.

No spreadsheet library is assumed.  An ``.xlsx`` file is a zip of XML
parts, so decoding and encoding are small per-file helpers that run inside
Spark tasks (``mapInPandas``); Spark partitions the files and sorts the rows.
Both stream: beside the file itself, a task holds a few thousand rows.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import EXCEL_MAX_ROWS
from ledgerloom.operators.common import ordinal_within

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships"}
# Tags of a cell and its value.
CELL, VALUE = f"{{{NS['m']}}}c", f"{{{NS['m']}}}v"
REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

GRID_SCHEMA = "file_id long, sheet_name string, page_no int, table_no int, row_no long, cells array<string>, error string"
GRID_COLUMNS = ["file_id", "sheet_name", "page_no", "table_no", "row_no", "cells", "error"]
# The rows of one day in an exported group are ranked in this many pieces.
DAY_PIECES = 64
# Decoded rows leave a task in batches of this many.
BATCH_ROWS = 4096
# Workbooks are decoded in this many pieces for each core.
PIECES_PER_CORE = 4
EXPORT_SCHEMA = "group_key string, part int, name string, rows long, content binary"


# ------------------------------------------------------------------ decoding

@lru_cache(1 << 16)
def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _elements(z: zipfile.ZipFile, part: str, parent: str, tag: str) -> Iterator[ET.Element]:
    """The elements ``tag`` below ``parent``, each dropped once the next one is read."""
    holder = None
    with z.open(part) as f:
        for event, e in ET.iterparse(f, ("start", "end")):
            if event == "start" and e.tag == f"{{{NS['m']}}}{parent}":
                holder = e
            elif event == "end" and e.tag == f"{{{NS['m']}}}{tag}":
                yield e
                holder.clear()


def _text(e: ET.Element) -> str:
    return "".join(t.text or "" for t in e.iter(f"{{{NS['m']}}}t"))


def _first_sheet(z: zipfile.ZipFile) -> tuple[str, str]:
    """Name and zip part of the first sheet."""
    sheet = ET.fromstring(z.read("xl/workbook.xml")).find("m:sheets/m:sheet", NS)
    rid = sheet.get(f"{{{NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(f"{REL_NS}Relationship") if r.get("Id") == rid).lstrip("/")
    return sheet.get("name"), target if target.startswith("xl/") else f"xl/{target}"


def _rows(z: zipfile.ZipFile, part: str, shared: list[str]) -> Iterator[tuple[int, dict[int, str | None]]]:
    """Physical row number from 0, and the cells by column."""
    for row in _elements(z, part, "sheetData", "row"):
        cells = {}
        for c in row.findall(CELL):
            kind = c.get("t")
            v = _text(c) if kind == "inlineStr" else c.findtext(VALUE)
            cells[_column_index(c.get("r"))] = shared[int(v)] if kind == "s" and v else v
        yield int(row.get("r")) - 1, cells


def decode_first_sheet(content: bytes) -> Iterator[tuple[str, int, list]]:
    """Sheet name, physical row number from 0, and cells padded to the sheet's width, row by row.

    The whole sheet is read for its width first, so a damaged file fails before
    its first row is given.  Only a sheet of many rows is then read again.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        name, part = _first_sheet(z)
        strings = "xl/sharedStrings.xml"
        shared = [_text(si) for si in _elements(z, strings, "sst", "si")] if strings in z.namelist() else []
        rows = _rows(z, part, shared)
        kept = list(islice(rows, BATCH_ROWS))
        width = max((max(cells, default=-1) + 1 for _, cells in chain(kept, rows)), default=0)
        for r, cells in kept if len(kept) < BATCH_ROWS else _rows(z, part, shared):
            yield name, r, [cells.get(i) for i in range(width)]


def _decode_batches(batches):
    for pdf in batches:
        out = []
        for fid, content in zip(pdf["file_id"], pdf["content"]):
            try:
                for name, r, cells in decode_first_sheet(bytes(content)):
                    out.append((fid, name, None, 0, r, cells, None))
                    if len(out) == BATCH_ROWS:
                        yield pd.DataFrame(out, columns=GRID_COLUMNS)
                        out = []
            except Exception as e:  # a corrupt file becomes one error row
                out.append((fid, None, None, None, -1, None, f"{type(e).__name__}: {e}"))
        yield pd.DataFrame(out, columns=GRID_COLUMNS)


def scan_workbooks(files: DataFrame) -> DataFrame:
    """(file_id, content) workbook payloads to cell rows of their first sheet.

    Filter the files before calling: predicates do not cross the decoder.
    Decoding takes far longer than reading the files, and a few tasks may read
    them all, so they are dealt over all cores first, in more pieces than cores
    because workbooks differ in size.
    """
    pieces = PIECES_PER_CORE * files.sparkSession.sparkContext.defaultParallelism
    return files.select("file_id", "content").repartition(pieces, "file_id").mapInPandas(_decode_batches, GRID_SCHEMA)


# ------------------------------------------------------------------ encoding

def _col_letters(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, rem = divmod(i - 1, 26)
        s = chr(65 + rem) + s
    return s


class WorkbookWriter:
    """An ``.xlsx`` with one sheet, written row by row: text as inline strings, numbers as numbers."""

    def __init__(self, sheet_name: str, header: list[str]):
        workbook = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                    f'<workbook xmlns="{NS["m"]}" xmlns:r="{NS["r"]}"><sheets>'
                    f'<sheet name="{escape(sheet_name)}" sheetId="1" r:id="rId1"/></sheets></workbook>')
        rels = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
                'Target="worksheets/sheet1.xml"/></Relationships>')
        root_rels = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                     '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                     '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
                     'Target="xl/workbook.xml"/></Relationships>')
        types = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                 '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
                 '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
                 '<Default Extension="xml" ContentType="application/xml"/>'
                 '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
                 '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
                 '</Types>')
        self.buf = io.BytesIO()
        self.zip = zipfile.ZipFile(self.buf, "w", zipfile.ZIP_DEFLATED)
        self.zip.writestr("[Content_Types].xml", types)
        self.zip.writestr("_rels/.rels", root_rels)
        self.zip.writestr("xl/workbook.xml", workbook)
        self.zip.writestr("xl/_rels/workbook.xml.rels", rels)
        self.sheet = self.zip.open("xl/worksheets/sheet1.xml", "w")
        self.sheet.write(('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                          f'<worksheet xmlns="{NS["m"]}"><sheetData>').encode())
        self.letters = [_col_letters(i) for i in range(len(header))]
        self.rows = 0
        self.write([header])

    def _cell(self, column: str, v) -> str:
        if v is None or (isinstance(v, float) and v != v):
            return ""
        ref = f"{column}{self.rows}"
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return f'<c r="{ref}"><v>{repr(float(v))}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t>{escape(str(v))}</t></is></c>'

    def write(self, rows: list[list]) -> None:
        for values in rows:
            self.rows += 1
            cells = "".join(map(self._cell, self.letters, values))
            self.sheet.write(f'<row r="{self.rows}">{cells}</row>'.encode())

    def finish(self) -> bytes:
        self.sheet.write(b"</sheetData></worksheet>")
        self.sheet.close()
        self.zip.close()
        return self.buf.getvalue()


def export_groups(df: DataFrame, keys: list[str], columns: list[str], max_rows: int = EXCEL_MAX_ROWS - 1,
                  order: str = "date") -> DataFrame:
    """One workbook per group and part; a part holds at most ``max_rows`` data rows.

    Every row gets its position within the group (by ``order``, then by its
    values), so the part is known before rows are gathered.  Days are ranked in
    ``DAY_PIECES`` pieces, so a group with most of the rows is ranked by many tasks.
    Spark sorts the rows of a part, and a task writes them as they come.
    Output: (group_key, part, name, rows, content).
    """
    day = F.coalesce(F.datediff(F.col(order), F.lit("1970-01-01").cast("date")), F.lit(-10**9)).cast("long")
    placed = df.withColumn("__h", F.xxhash64(*columns)).withColumn("__o", day * DAY_PIECES + F.pmod("__h", F.lit(DAY_PIECES)))
    numbered = ordinal_within(placed, keys, "__o", "__pos", bucket_rows=1, ties=["__h", *columns])
    parts = numbered.select(F.concat_ws("_", *[F.col(k).cast("string") for k in keys]).alias("group_key"),
                            (F.col("__pos") / F.lit(max_rows)).cast("int").alias("part"), "__pos", *columns)

    def write(batches):
        writer, at = None, None
        for pdf in batches:
            for key, rows in pdf.groupby(["group_key", "part"], sort=False):
                if key != at:
                    if writer:
                        yield _export_row(at, writer)
                    writer, at = WorkbookWriter(key[0][:31], columns), key
                writer.write(rows[columns].astype(object).where(rows[columns].notna(), None).values.tolist())
        if writer:
            yield _export_row(at, writer)

    return parts.repartition("group_key", "part").sortWithinPartitions("group_key", "part", "__pos").mapInPandas(write, EXPORT_SCHEMA)


def _export_row(key: tuple[str, int], writer: WorkbookWriter) -> pd.DataFrame:
    return pd.DataFrame([{"group_key": key[0], "part": key[1], "name": f"{key[0]}_{key[1]:03d}.xlsx",
                          "rows": writer.rows - 1, "content": writer.finish()}])

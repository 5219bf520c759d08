"""Decode .xlsx workbook files into the cell table, on the executors.

Files are read with Spark's ``binaryFile`` source (whole files, packed into
partitions by size) and decoded by ``mapInArrow``: each task unzips its
workbooks with the standard library and streams every sheet's XML, emitting
one row per non-blank cell. Cached values are read (formulas are not
evaluated). A file that cannot be decoded yields one row with ``error`` set
and no cell, so unreadable files are reported rather than failing the job.
"""

from __future__ import annotations

import datetime as dt
import functools
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DECODED_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("sheet", T.StringType()),
    T.StructField("row", T.IntegerType()), T.StructField("col", T.IntegerType()),
    T.StructField("text", T.StringType()), T.StructField("num", T.DoubleType()),
    T.StructField("date", T.DateType()), T.StructField("error", T.StringType()),
])
CELL_COLUMNS = ["file", "sheet", "row", "col", "text", "num", "date"]

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
_M = "{%s}" % _NS["m"]
#: Built-in number formats that display dates (ECMA-376 part 1, 18.8.30).
BUILTIN_DATE_FORMATS = frozenset({14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47})
_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")
_REF = re.compile(r"([A-Z]+)([0-9]+)")
_EPOCH_1900 = dt.date(1899, 12, 30)
_EPOCH_1904 = dt.date(1904, 1, 1)


@functools.cache
def _col_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _is_date_format(code: str) -> bool:
    """A custom number format shows a date when it has d, m or y outside quotes and brackets."""
    code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code.split(";")[0]).lower()
    return bool(re.search(r"[dy]", code)) or ("m" in code and not re.search(r"[hs]", code))


def _unescape(text: str) -> str:
    """Characters that XML can't hold are written as ``_xHHHH_``."""
    return _ESCAPE.sub(lambda m: chr(int(m.group(1), 16)), text)


def _text_of(el) -> str:
    """The text of a string item: plain or in formatted runs, without phonetic hints."""
    return _unescape("".join(t.text or "" for path in ("m:t", "m:r/m:t") for t in el.findall(path, _NS)))


class _Workbook:
    def __init__(self, data: bytes):
        self.zf = zipfile.ZipFile(io.BytesIO(data))
        names = set(self.zf.namelist())
        wb = ET.fromstring(self.zf.read("xl/workbook.xml"))
        pr = wb.find("m:workbookPr", _NS)
        self.epoch = _EPOCH_1904 if pr is not None and pr.get("date1904") in ("1", "true") \
            else _EPOCH_1900
        rels = ET.fromstring(self.zf.read("xl/_rels/workbook.xml.rels"))
        target = {r.get("Id"): r.get("Target") for r in rels.findall("pr:Relationship", _NS)}
        self.sheets = []
        for s in wb.find("m:sheets", _NS).findall("m:sheet", _NS):
            t = target[s.get("{%s}id" % _NS["r"])]
            path = t.lstrip("/") if t.startswith("/") else posixpath.normpath(posixpath.join("xl", t))
            self.sheets.append((s.get("name"), path))
        self.strings = []
        if "xl/sharedStrings.xml" in names:
            sst = ET.fromstring(self.zf.read("xl/sharedStrings.xml"))
            self.strings = [_text_of(si) for si in sst.findall("m:si", _NS)]
        self.date_styles = set()
        if "xl/styles.xml" in names:
            st = ET.fromstring(self.zf.read("xl/styles.xml"))
            custom = {int(f.get("numFmtId")): f.get("formatCode", "")
                      for f in st.iter(_M + "numFmt")}
            xfs = st.find("m:cellXfs", _NS)
            for i, xf in enumerate(xfs.findall("m:xf", _NS) if xfs is not None else []):
                fid = int(xf.get("numFmtId", "0"))
                if fid in BUILTIN_DATE_FORMATS or (fid in custom and _is_date_format(custom[fid])):
                    self.date_styles.add(i)

    def cells(self, file: str) -> Iterator[tuple]:
        for name, path in self.sheets:
            row = 0
            with self.zf.open(path) as fh:
                for _, line in ET.iterparse(fh):
                    if line.tag != _M + "row":
                        continue
                    row, col = int(line.get("r", row + 1)), 0
                    for el in line.iter(_M + "c"):
                        # A cell without a reference follows the one before it.
                        m = _REF.fullmatch(el.get("r", ""))
                        row, col = (int(m.group(2)), _col_number(m.group(1))) if m else (row, col + 1)
                        out = self._cell(file, name, row, col, el)
                        if out is not None:
                            yield out
                    line.clear()

    def _cell(self, file: str, sheet: str, row: int, col: int, el) -> tuple | None:
        kind = el.get("t", "n")
        v = el.find(_M + "v")
        if kind == "inlineStr":
            is_ = el.find(_M + "is")
            return None if is_ is None else (file, sheet, row, col, _text_of(is_), None, None)
        if v is None or v.text is None:
            return None
        raw = v.text
        if kind == "s":
            return file, sheet, row, col, self.strings[int(raw)], None, None
        if kind in ("str", "e"):
            return file, sheet, row, col, _unescape(raw), None, None
        if kind == "b":
            return file, sheet, row, col, None, float(raw), None
        if kind == "d":
            return file, sheet, row, col, None, None, dt.date.fromisoformat(raw[:10])
        num = float(raw)
        if int(el.get("s", "0")) in self.date_styles:
            return file, sheet, row, col, None, None, self.epoch + dt.timedelta(days=int(num // 1))
        return file, sheet, row, col, None, num, None


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.string(), pa.string(), pa.int32(), pa.int32(), pa.string(), pa.float64(), pa.date32(), pa.string()]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):  # one workbook in memory at a time
            file = posixpath.basename(path.as_py())
            try:
                rows = [r + (None,) for r in _Workbook(content.as_py()).cells(file)]
            except Exception as exc:
                rows = [(file, None, None, None, None, None, None, f"{type(exc).__name__}: {exc}")]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], DECODED_SCHEMA.names)


def decode_workbooks(spark: SparkSession, path: str | list[str], glob: str = "*.xlsx",
                     recursive: bool = False) -> DataFrame:
    """Decoded rows of every workbook under ``path`` (a folder, or files by name): cells, plus one row per unreadable file."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", str(recursive).lower()).load(path)
             .select("path", "content"))
    return files.mapInArrow(_decode, DECODED_SCHEMA)


def workbook_cells(decoded: DataFrame) -> DataFrame:
    """The cell table of the decoded workbooks (unreadable files left out)."""
    return decoded.where(F.col("error").isNull()).select(*CELL_COLUMNS)


def unreadable_files(decoded: DataFrame) -> DataFrame:
    """``file, error`` for every workbook that could not be decoded."""
    return decoded.where(F.col("error").isNotNull()).select("file", "error")


#: Sheet row of a rate workbook's first observation; date and rate are in columns 1 and 2.
FIRST_RATE_ROW = 12


def rate_workbook_rows(decoded: DataFrame) -> DataFrame:
    """Observations of decoded rate workbooks: ``series, date, real_int_rate, reason``.

    The series is the file's name without its ending. A workbook whose last row
    has no date is cut short or broken, so all its rows carry the ``reason``
    ``no_last_date``; an unreadable one has a single row, ``unreadable``. Nothing above
    the first observation or right of the rates counts; a date without a rate
    keeps its row.
    """
    counts = (F.col("row") >= FIRST_RATE_ROW) & F.col("col").isin(1, 2)
    lines = decoded.groupBy("file", F.when(counts, F.col("row")).otherwise(0).alias("line")).agg(
        F.max(F.when(counts & (F.col("col") == 1), F.col("date"))).alias("date"),
        F.max(F.when(counts & (F.col("col") == 2), F.col("num"))).alias("real_int_rate"),
        F.max("error").alias("error"))
    last = F.max(F.struct("line", "date")).over(Window.partitionBy("file"))
    return (lines.withColumn("last", last)
            .select(F.regexp_replace("file", r"\.xlsx$", "").alias("series"), "date", "real_int_rate",
                    F.when(F.col("error").isNotNull(), "unreadable")
                    .when(F.col("last.date").isNull(), "no_last_date").alias("reason"))
            .where("date is not null or reason is not null"))


def load_rate_workbooks(rows: DataFrame) -> DataFrame:
    """One rate per series and date from the rows of all accepted rate workbooks."""
    return rows.where("reason is null").groupBy("series", "date").agg(F.max("real_int_rate").alias("real_int_rate"))


def rejected_rate_workbooks(rows: DataFrame) -> DataFrame:
    """``source, kind, reason`` of the rate workbooks that were left out."""
    return rows.where("reason is not null").select(
        F.col("series").alias("source"), F.lit("rate_workbook").alias("kind"), "reason").distinct()


def discover_landing(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Workbook files present in a landing folder: ``path, file_name, size_bytes, modified``."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
            .select("path", F.element_at(F.split("path", "/"), -1).alias("file_name"),
                    F.col("length").alias("size_bytes"),
                    F.col("modificationTime").alias("modified")))

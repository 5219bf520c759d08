"""Column expressions for periods, cell dates, workbook names and labels.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors next to the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A delivered workbook name: ``<entity>-eps-est YYYY MM DD[ rN].xlsx``; the entity
#: part is lower-case letters, digits and hyphens (matched case-sensitively).
WORKBOOK_NAME_PATTERN = r"^([a-z0-9-]+)-eps-est ([0-9]{4}) ([0-9]{2}) ([0-9]{2})( r[0-9]+)?\.xlsx$"
#: A text date at the start of a cell: month/day/four-digit year.
TEXT_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quarter_key(date: str | Column) -> Column:
    """``YYYY-Qn`` of a date, ``n`` = (month + 2) div 3; sorts lexically in time order."""
    d = _col(date)
    return F.when(d.isNotNull(),
                  F.concat(F.lpad(F.year(d).cast("string"), 4, "0"), F.lit("-Q"),
                           F.quarter(d).cast("string")))


def key_year(yr_qtr: str | Column) -> Column:
    """The year part (``YYYY``) of a quarter key."""
    return F.substring(_col(yr_qtr), 1, 4)


def is_fourth_quarter(yr_qtr: str | Column) -> Column:
    return _col(yr_qtr).endswith("4")


def quarter_index(yr_qtr: str | Column) -> Column:
    """An integer quarter number (year * 4 + quarter - 1) for quarter arithmetic."""
    k = _col(yr_qtr)
    return F.substring(k, 1, 4).cast("int") * 4 + F.substring(k, 7, 1).cast("int") - 1


def text_date(text: str | Column) -> Column:
    """The first space-separated word of a text read as ``M/D/YYYY``; null unless a real date."""
    word = F.substring_index(_col(text), " ", 1)
    return F.when(word.rlike(TEXT_DATE_PATTERN), F.try_to_date(word, "M/d/yyyy"))


def cell_date(date: str | Column = "date", text: str | Column = "text") -> Column:
    """A cell's date value, else its text's leading ``M/D/YYYY`` word, else null."""
    return F.coalesce(_col(date), text_date(text))


def workbook_entity(name: str | Column) -> Column:
    """Entity of a valid workbook name (upper-cased), else null."""
    n = _col(name)
    return F.when(n.rlike(WORKBOOK_NAME_PATTERN),
                  F.upper(F.regexp_extract(n, WORKBOOK_NAME_PATTERN, 1)))


def workbook_date(name: str | Column) -> Column:
    """The file date of a valid workbook name; null for other names or impossible dates."""
    n = _col(name)
    ymd = F.concat_ws("-", *[F.regexp_extract(n, WORKBOOK_NAME_PATTERN, i) for i in (2, 3, 4)])
    return F.when(n.rlike(WORKBOOK_NAME_PATTERN), F.try_to_date(ymd, "yyyy-MM-dd"))


def file_entity(file: str | Column) -> Column:
    """Entity of a workbook file: the text before ``-eps-est``, upper-cased."""
    return F.upper(F.substring_index(_col(file), "-eps-est", 1))


def parse_workbook_name(df, name_col: str = "file_name"):
    """Add ``valid``, ``entity`` and ``file_date`` parsed from a file-name column."""
    d = workbook_date(name_col)
    return (df.withColumn("file_date", d)
              .withColumn("entity", F.when(d.isNotNull(), workbook_entity(name_col)))
              .withColumn("valid", d.isNotNull()))

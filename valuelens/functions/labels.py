"""Column expressions that clean sheet labels and headers and label periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Name given to the first sector-sheet row, which holds the whole index.
INDEX_NAME = "INDEX"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sector_name(label: str | Column) -> Column:
    """Sector name of a sector-sheet row label.

    Text before the first `` (``, trailing white space removed, the first two
    space-separated words (the index name) dropped, the rest joined with ``_``:
    ``"<Two Words> Real Estate (note)"`` gives ``Real_Estate``.
    """
    head = F.regexp_replace(F.substring_index(_col(label), " (", 1), r"\s+$", "")
    words = F.split(head, " ")
    return F.array_join(F.slice(words, 3, F.greatest(F.size(words) - 2, F.lit(0))), "_")


def raw_header(text: str | Column = "text", num: str | Column = "num") -> Column:
    """A header cell as text: its text, or its number written as an integer."""
    return F.coalesce(_col(text), _col(num).try_cast("bigint").cast("string"))


def year_header(raw: str | Column) -> Column:
    """A year header without its note mark: the text before the first ``*``."""
    return F.substring_index(_col(raw), "*", 1)


def quarter_label(raw: str | Column) -> Column:
    """A quarter label's first space-separated word (``Q2 (prelim.)`` gives ``Q2``)."""
    return F.substring_index(_col(raw), " ", 1)


def measure_header(raw: str | Column) -> Column:
    """A sector-sheet header as ``YYYY MMM``: year (first four characters) and measure (last three)."""
    r = _col(raw)
    return F.concat(F.substring(r, 1, 4), F.lit(" "), F.substring(r, -3, 3))


def year_label(year: str | Column, settled: str | Column) -> Column:
    """``year`` when the year's index reported EPS is known, else ``year`` + ``E``."""
    return F.when(_col(settled), _col(year)).otherwise(F.concat(_col(year), F.lit("E")))

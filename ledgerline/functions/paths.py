"""Column expressions for dates, date ranges and zone paths."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default layout of published folders: year, day, month, zero-padded.
DEFAULT_LAYOUT = "yyyy/dd/MM"


def as_date(value: str | dt.date | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def check_range(start: str | dt.date | None, end: str | dt.date | None) -> tuple[dt.date | None, dt.date | None]:
    """Parse a half-open ``[start, end)`` range; a start after the end is rejected."""
    s, e = as_date(start), as_date(end)
    if s is not None and e is not None and s > e:
        raise ValueError(f"date range starts after it ends: {s} > {e}")
    return s, e


def in_range(ds: Column, start: dt.date | None, end: dt.date | None) -> Column:
    """``start <= ds < end``; a missing bound is open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ds >= F.lit(start))
    if end is not None:
        cond = cond & (ds < F.lit(end))
    return cond


def layout_folder(ds: Column, layout: str = DEFAULT_LAYOUT) -> Column:
    """Date folder of a day under a ``date_format`` layout such as ``yyyy/dd/MM``."""
    return F.date_format(ds, layout)


def daily_file_name(ds: Column, prefix: str = "sales_", suffix: str = ".csv") -> Column:
    """``sales_<yyyy-mm-dd>.csv`` for a day."""
    return F.concat(F.lit(prefix), F.date_format(ds, "yyyy-MM-dd"), F.lit(suffix))


def staged_name(file_name: Column) -> Column:
    """A ``.json`` file name with its final suffix swapped for ``.avro``."""
    return F.regexp_replace(file_name, r"\.json$", ".avro")

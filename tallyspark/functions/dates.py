"""Date arithmetic used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of spreadsheet serial dates: serial 1 is 1899-12-31 in this scheme,
# so serial 42370 is 2016-01-01 and serial 61 is 1900-03-01.
SERIAL_EPOCH = "1899-12-30"


def serial_to_date(col: Column | str) -> Column:
    """Spreadsheet serial number -> date; the fraction (time of day) is dropped."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_add(F.lit(SERIAL_EPOCH).cast("date"), F.floor(c).cast("int"))


def month_index(col: Column | str) -> Column:
    """Months since year 0: differences count calendar-month boundaries."""
    c = F.col(col) if isinstance(col, str) else col
    return F.year(c) * 12 + F.month(c)


def month_offset(later: Column | str, earlier: Column | str) -> Column:
    """Number of month boundaries between two dates (Jan-31 -> Feb-01 is 1)."""
    return month_index(later) - month_index(earlier)


def week_label(col: Column | str) -> Column:
    """Label of the Monday-to-Sunday week holding the date: that Monday minus one day."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_sub(F.to_date(F.date_trunc("week", c)), 1)

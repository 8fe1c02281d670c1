"""Text normalisation helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.split/str.strip see it: the Unicode
# White_Space class plus the four ASCII information separators.
WS_CLASS = r"[\s\x1c-\x1f]"
WS_RUN = r"(?U)" + WS_CLASS + "+"


def norm(col: Column | str) -> Column:
    """Grouping key of a categorical text value: trimmed, lower case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def is_blank(col: Column) -> Column:
    """True for an empty or white-space-only string."""
    return col.rlike(r"(?U)^" + WS_CLASS + "*$")


def strip_ws(col: Column) -> Column:
    """Remove surrounding Unicode white space."""
    return F.regexp_replace(col, r"(?U)^" + WS_CLASS + "+|" + WS_CLASS + "+$", "")

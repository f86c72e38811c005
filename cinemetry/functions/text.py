"""Text column expressions (all native Catalyst expressions, no Python)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it: the Unicode White_Space
# property (space, tab, newline, no-break space, ...) plus the four ASCII
# separator controls U+001C..U+001F.
_WS = r"[\s\x1c-\x1f]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    Unlike ``F.trim`` this also removes tabs, newlines and no-break spaces.
    """
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def strip_or_blank(c: str | Column) -> Column:
    """Strip a text value and turn null into ''."""
    return F.coalesce(strip_ws(c), F.lit(""))


def strip_non_ascii(c: str | Column) -> Column:
    """Delete every character above U+007F and change nothing else."""
    return F.regexp_replace(_col(c), r"[^\x00-\x7F]", "")


def int_or_null(c: str | Column, dtype: str = "int") -> Column:
    """Read text as an integer the way ``int()`` does, else null.

    Surrounding white space and one sign are allowed; anything else, or an
    out-of-range value, gives null.
    """
    s = strip_ws(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast(dtype))


def double_or_null(c: str | Column) -> Column:
    """Read text as a decimal number, else null."""
    s = strip_ws(c)
    return F.when(s.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), s.try_cast("double"))

"""String helpers that keep ANSI mode on: no throwing casts or index errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, optionally with an exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Strip leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def parse_measure(c) -> Column:
    """Text measure -> double. Empty, '#N/A' or non-numeric cells become null."""
    t = trim_ws(c)
    ok = (~col_(c).contains("#N/A")) & t.rlike(DECIMAL_PATTERN)
    return F.when(ok, t.try_cast("double"))


def blank_to_null(c) -> Column:
    return F.nullif(col_(c), F.lit(""))


def part(c, sep: str, n: int) -> Column:
    """1-based n-th piece of ``c`` split on the literal ``sep``; null if absent."""
    return F.get(F.split(col_(c), _quote(sep)), F.lit(n - 1))


def replace_first(c, old: str, new: str) -> Column:
    """Replace only the first literal occurrence of ``old``."""
    o = _quote(old)
    return F.regexp_replace(col_(c), f"^(.*?){o}", f"$1{new}")


def extract_or_null(c, pattern: str, group: int = 0) -> Column:
    """regexp_extract that yields null instead of '' when nothing matches."""
    return F.when(col_(c).rlike(pattern), F.regexp_extract(col_(c), pattern, group))


def _quote(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\-" else ch for ch in s)

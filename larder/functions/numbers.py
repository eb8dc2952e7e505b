"""Parsing of numbers that arrive as dirty text (currency marks, units, sentinels)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# After stripping, a value must be an optional '-', digits and at most one '.',
# with at least one digit.
_NUMBER_SHAPE = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# A plain number may have a sign and an exponent, but no type suffix.
_PLAIN_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_number(c: Column | str) -> Column:
    """Drop every character that is not a digit, '.' or '-'."""
    return F.regexp_replace(_col(c), r"[^0-9.\-]", "")


def parse_number(c: Column | str, default: float | None = 0.0) -> Column:
    """Strip-then-parse a money or measure text; unparsable values get ``default``.

    ``'$1,234.50'`` gives 1234.5, ``'(12.50)'`` 12.5 (the sign is lost, as in
    the source exports), ``'2 pcs'`` 2 and ``'1.2.3'`` the default.
    """
    s = strip_number(c)
    parsed = F.when(s.rlike(_NUMBER_SHAPE), s.try_cast("double"))
    return parsed if default is None else F.coalesce(parsed, F.lit(float(default)))


def parse_integer(c: Column | str, default: int | None = 0) -> Column:
    """As :func:`parse_number`, then truncated toward zero (``'-3.9'`` gives -3)."""
    parsed = parse_number(c, None).try_cast("bigint")  # more than 19 digits are no quantity
    return parsed if default is None else F.coalesce(parsed, F.lit(int(default)).cast("bigint"))


def parse_plain_number(c: Column | str, default: float = 0.0) -> Column:
    """Trim and read as a plain number without stripping symbols; else ``default``.

    Texts that a cast would accept but that are not amounts (``NaN``, ``Infinity``, ``12.5d``) also take the default.
    """
    text = F.trim(_col(c))
    v = text.try_cast("double")
    plain = text.rlike(_PLAIN_SHAPE) & v.isNotNull() & (F.abs(v) != F.lit(float("inf")))
    return F.when(plain, v).otherwise(F.lit(float(default)))

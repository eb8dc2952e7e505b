"""Parsing of sale dates written in several layouts.

Accepted layouts, after trimming, each matched as a whole value:
``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-dd'T'HH:mm:ss``, ``yyyy-MM-dd HH:mm``,
``yyyy-MM-dd`` and a slash date with an optional `` HH:mm``.  Slash dates are
month-first unless the caller asks for day-first.  Invalid calendar values
(``31/02/2023``) do not parse.  Results are naive timestamps.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IMPUTED_DATE = datetime(2023, 1, 1)

_ISO = r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2})(?::([0-5]\d))?)?$"
_SLASH = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2}))?$"


def parse_sale_date(c: Column | str, day_first: Column | bool = False) -> Column:
    """Parse one date text into ``timestamp_ntz``; null when it does not parse."""
    s = F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"^\s+|\s+$", "")
    iso_ok = s.rlike(_ISO)
    # 'yyyy-MM-dd HH:mm:ss' needs the space before the time; 'T' only with seconds.
    iso_shape_ok = iso_ok & ~s.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$")
    def at(pos: int, default: int = 0) -> Column:
        v = F.substring(s, pos, 2 if pos > 1 else 4)
        return F.when(v == "", F.lit(default)).otherwise(v.cast("int"))

    # The shape is checked by the pattern, so the parts sit at fixed positions.
    iso = F.try_make_timestamp_ntz(at(1), at(6), at(9), at(12), at(15), at(18).cast("decimal(16,6)"))
    # The shape is checked by the pattern; splitting on '/', ' ' and ':' gives the parts.
    parts = F.split(s, "[/ :]")

    def part(i: int) -> Column:
        return F.coalesce(F.get(parts, i).cast("int"), F.lit(0))

    a, b = part(0), part(1)
    first = day_first if isinstance(day_first, Column) else F.lit(bool(day_first))
    month = F.when(first, b).otherwise(a)
    day = F.when(first, a).otherwise(b)
    slash = F.try_make_timestamp_ntz(part(2), month, day, part(3), part(4), F.lit(0).cast("decimal(16,6)"))
    return F.when(iso_shape_ok, iso).when(s.rlike(_SLASH), slash)


def column_has_any_date(df: DataFrame, c: str) -> bool:
    """Whether any value of the column parses month-first (stops at the first one found)."""
    return not df.select(c).where(parse_sale_date(c).isNotNull()).isEmpty()


def parse_feed_dates(df: DataFrame, c: str, imputed: datetime | None = IMPUTED_DATE,
                     day_first: bool | None = None) -> tuple[Column, Column]:
    """Date and imputed-flag columns for a whole feed column.

    Slash dates read month-first; only when no value of the whole column
    parses are they re-read day-first (decided by a one-row aggregate unless
    ``day_first`` is given, as it must be for a stream).  Failures take
    ``imputed`` (or stay null when ``imputed`` is None) and are flagged.
    """
    if day_first is None:
        day_first = not column_has_any_date(df, c)
    parsed = parse_sale_date(c, day_first)
    flag = parsed.isNull()
    if imputed is None:
        return parsed, flag
    return F.coalesce(parsed, F.lit(imputed).cast("timestamp_ntz")), flag

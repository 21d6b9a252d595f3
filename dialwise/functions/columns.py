"""Small column builders used throughout the scoring pipeline.

They only compose ``pyspark.sql.functions`` so every expression stays inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from dialwise.config import as_text


def ntz(instant) -> Column:
    """A zone-free timestamp literal.

    ``F.lit(datetime)`` would build a zoned value, so the text is cast instead.
    """
    return F.lit(as_text(instant)).cast("timestamp_ntz")


def rtrim_spaces(col: Column | str) -> Column:
    """Remove trailing U+0020 characters only; tabs, accents and case stay."""
    return F.rtrim(F.col(col) if isinstance(col, str) else col)


def rounded(col: Column | str, decimals: int) -> Column:
    """Round a double for comparisons, so exact-arithmetic ties stay ties."""
    return F.round(F.col(col) if isinstance(col, str) else col, decimals)


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def ladder(value: Column, steps: Sequence[tuple[float, object]], default) -> Column:
    """Step function: the first ``value >= threshold`` from the top wins."""
    expr = None
    for threshold, out in steps:
        cond = value >= F.lit(threshold)
        expr = F.when(cond, F.lit(out)) if expr is None else expr.when(cond, F.lit(out))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def midnights_between(later: Column, earlier: Column) -> Column:
    """Calendar days from the date of ``earlier`` to the date of ``later``.

    This counts midnights crossed (23:59 to 00:01 is one day), unlike the
    three-argument ``datediff``, which counts whole elapsed days.
    """
    return F.datediff(F.to_date(later), F.to_date(earlier))


def clock_micros(ts: Column) -> Column:
    """Microseconds of a zone-free timestamp since 1970-01-01 00:00:00 on its own clock.

    Differences between instants ignore daylight saving and the session's zone.
    """
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = F.hour(ts) * F.lit(3600) + F.minute(ts) * F.lit(60) + F.extract(F.lit("SECOND"), ts)
    return days * F.lit(86_400_000_000) + (seconds * F.lit(1_000_000)).cast("bigint")


def window_start(as_of: Column, days: int) -> Column:
    """The instant exactly ``days`` days before ``as_of``, time of day kept."""
    return F.timestamp_add("DAY", F.lit(-days), as_of)

"""Column-expression helpers shared by the operators; all are Spark built-ins."""

from dialwise.functions.columns import (
    ntz,
    rtrim_spaces,
    rounded,
    ratio_or_zero,
    ladder,
    midnights_between,
    window_start,
)

__all__ = [
    "ntz",
    "rtrim_spaces",
    "rounded",
    "ratio_or_zero",
    "ladder",
    "midnights_between",
    "window_start",
]

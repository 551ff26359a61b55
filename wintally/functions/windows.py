"""Event-time windows aligned to 1970-01-01 00:00 UTC.

A window ``[start, start + length)`` has a start that is a multiple of the
slide; tumbling windows are those whose slide equals their length.
:func:`time_window` is Spark's own ``window``, used by single queries and
streams; the one-scan runner for many specs computes the same windows by
epoch arithmetic (see :mod:`wintally.operators.multi_spec`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def time_window(ts: Column, window_s: int, slide_s: int) -> Column:
    """Spark's window struct ``{start, end}`` for literal lengths."""
    if slide_s == window_s:
        return F.window(ts, f"{window_s} seconds")
    return F.window(ts, f"{window_s} seconds", f"{slide_s} seconds")


def last_window_end(ts: Column, window_s: int, slide_s: int) -> Column:
    """End of the last window that a time falls in."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(slide_s * MICROS)) + F.lit(window_s * MICROS))

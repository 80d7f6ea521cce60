"""Formatting of scores and text for the dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Title and artist lengths shown on the last-played tiles.
TITLE_CHARS = 30
ARTIST_CHARS = 25


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_score(x) -> Column:
    """Two-decimal text of a double, rounding its exact binary value half to even.

    0.575 is stored as 0.57499999..., so it gives ``0.57``; 0.125 gives ``0.12``.
    No digit grouping; NaN and infinities read ``nan``, ``inf`` and ``-inf``.
    """
    c = _as_col(x).cast("double")
    return (F.when(F.isnan(c), F.lit("nan"))
            .when(c == F.lit(float("inf")), F.lit("inf"))
            .when(c == F.lit(float("-inf")), F.lit("-inf"))
            .otherwise(F.call_function("format_number", c, F.lit("0.00"))))


def round_score(x) -> Column:
    """Round a double to two places as the recent-plays table does (half to even on x*100)."""
    return F.rint(_as_col(x).cast("double") * F.lit(100.0)) / F.lit(100.0)


def truncate_text(x, n: int) -> Column:
    """The first ``n`` Unicode code points of a text; NULL stays NULL."""
    return F.substring(_as_col(x), 1, n)

"""Column-expression helpers used across operators.

All helpers return JVM-side ``Column`` expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double, NULL when ``den`` is 0 or NULL (never raises under ANSI)."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def pair_filter(x: str | Column, y: str | Column) -> tuple[Column, Column]:
    """Both values where the pair is complete, else NULL on both sides."""
    both = col(x).isNotNull() & col(y).isNotNull()
    return F.when(both, col(x).cast("double")), F.when(both, col(y).cast("double"))


def safe_corr(x: str | Column, y: str | Column, window: Window | None = None) -> Column:
    """Sample Pearson correlation over complete pairs; NULL if either side is constant or n < 2.

    Spark's ``corr`` raises on a zero variance under ANSI mode, and NaN compares as
    larger than any number; this form gives NULL instead. With ``window`` the
    aggregates are taken over that window rather than a group.
    """
    xx, yy = pair_filter(x, y)
    parts = [F.covar_samp(xx, yy), F.stddev_samp(xx), F.stddev_samp(yy)]
    if window is not None:
        parts = [p.over(window) for p in parts]
    cov, sx, sy = parts
    return F.try_divide(cov, sx * sy)


def full_window_mean(x: str | Column, window: Window, n: int) -> Column:
    """Mean over a frame of ``n`` bars, NULL until the frame holds ``n`` non-NULL values."""
    return F.when(F.count(col(x)).over(window) == n, F.avg(col(x)).over(window))


def fixed2(x: str | Column) -> Column:
    """Number rounded half-up and printed with exactly two decimals."""
    return F.format_string("%.2f", F.round(col(x).cast("double"), 2))


def is_digits(c: str | Column) -> Column:
    """True when the text is one or more ASCII digits."""
    return col(c).rlike(r"^[0-9]+\z")

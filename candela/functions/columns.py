"""Small column-expression building blocks.

Everything here returns a ``pyspark.sql.Column`` built from Spark's native
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

NEW_YORK = "America/New_York"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: str | Column, den: str | Column) -> Column:
    """Division that gives NULL on a zero or NULL denominator, in ANSI mode too."""
    return F.try_divide(col(num), col(den))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that missing values have a single representation."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def series_window(keys: Sequence[str], ts: str) -> WindowSpec:
    """Rows of one series in time order."""
    return Window.partitionBy(*keys).orderBy(ts)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return w.rowsBetween(-(n - 1), Window.currentRow)


def running(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole(keys: Sequence[str]) -> WindowSpec:
    """Every row of the series, unordered."""
    return Window.partitionBy(*keys)


def full_mean(c: str | Column, w: WindowSpec, n: int) -> Column:
    """Mean over the trailing ``n`` rows, NULL unless all ``n`` hold values."""
    c = col(c)
    f = trailing(w, n)
    return F.when(F.count(c).over(f) == n, F.avg(c).over(f))


def full_stddev(c: str | Column, w: WindowSpec, n: int) -> Column:
    """Sample deviation over the trailing ``n`` rows, NULL unless all hold values."""
    c = col(c)
    f = trailing(w, n)
    return F.when(F.count(c).over(f) == n, F.stddev_samp(c).over(f))


def full_min(c: str | Column, w: WindowSpec, n: int) -> Column:
    c = col(c)
    f = trailing(w, n)
    return F.when(F.count(c).over(f) == n, F.min(c).over(f))


def full_max(c: str | Column, w: WindowSpec, n: int) -> Column:
    c = col(c)
    f = trailing(w, n)
    return F.when(F.count(c).over(f) == n, F.max(c).over(f))


def ny_wall_to_instant(wall: str | Column, zone: str = NEW_YORK) -> Column:
    """Read a naive wall-clock timestamp as time in ``zone``; return the instant.

    Independent of the session time zone: the wall time is converted to the
    session zone's wall time and then cast, which interprets it in that zone.
    Times in a skipped hour move forward; ambiguous times take the earlier
    (daylight) offset.
    """
    return F.convert_timezone(F.lit(zone), F.current_timezone(), col(wall)).cast("timestamp")


def instant_to_wall(ts: str | Column, zone: str = NEW_YORK) -> Column:
    """The naive wall-clock time in ``zone`` of an instant (``timestamp_ntz``)."""
    return F.convert_timezone(F.current_timezone(), F.lit(zone), col(ts).cast("timestamp_ntz"))


def percent_change(new: str | Column, old: str | Column) -> Column:
    """``100 * (new - old) / old``; NULL when ``old`` is 0 or NULL."""
    return F.lit(100.0) * safe_div(col(new) - col(old), col(old))


def grade(metric: str | Column, thresholds: Sequence[float]) -> Column:
    """Excellent, Good or Fair when strictly below the 1st, 2nd or 3rd threshold, else Poor."""
    m = col(metric)
    t1, t2, t3 = thresholds
    return (
        F.when(m.isNull(), F.lit(None).cast("string"))
        .when(m < t1, "Excellent")
        .when(m < t2, "Good")
        .when(m < t3, "Fair")
        .otherwise("Poor")
    )


# Grading thresholds of the error metrics (first, second, third), as displayed
# on the market dashboard: MAE 2/5/10, RMSE 3/7/15, MAPE 1.5/3/5.
MAE_THRESHOLDS = (2.0, 5.0, 10.0)
RMSE_THRESHOLDS = (3.0, 7.0, 15.0)
MAPE_THRESHOLDS = (1.5, 3.0, 5.0)


def seeded_split(seed: int, key_text: Column, train_fraction: float) -> Column:
    """'train' or 'test' from the md5 of ``'SEED|' + key_text``.

    The first 8 hex digits of the digest, read as an unsigned 32-bit integer,
    are compared with ``train_fraction * 2^32``.  The assignment depends only
    on the row's key, never on partitioning or order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}|"), key_text))
    u = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.when(u < F.lit(train_fraction * 2.0**32), "train").otherwise("test")

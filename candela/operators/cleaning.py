"""Validation, deduplication, gap filling and time localisation of bars.

Daily vendor lines become one bar per (symbol, bar_date); polled minute bars
become one accepted bar per (symbol, bar_ts).  Profiling never changes data:
outliers, zero prices and zero volumes pass through untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.columns import ny_wall_to_instant, safe_div

# The measures of a clean daily bar, in output order.
BAR_MEASURES = ("open", "high", "low", "close", "adj_close", "volume")
PRICE_COLUMNS = ("open", "high", "low", "close")

# Recognised layouts of the vendor's date text, as (label, pattern, format):
# ISO dates, US month/day/year with slashes, and eight compact digits.
DATE_LAYOUTS = (
    ("iso", r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    ("us_slash", r"^\d{2}/\d{2}/\d{4}$", "MM/dd/yyyy"),
    ("compact", r"^\d{8}$", "yyyyMMdd"),
)

_EDGE_SPACE = r"^\s+|\s+$"


def strip_text(c: str | Column) -> Column:
    """Text without surrounding white space (any kind, not only blanks)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _EDGE_SPACE, "")


def parse_layout(text: Column, pattern: str, fmt: str) -> Column:
    """The date written in exactly this layout, NULL if the text is not a real date in it."""
    return F.when(text.rlike(pattern), F.try_to_date(text, fmt))


def iso_trade_date(c: str | Column) -> Column:
    """The strict validity rule for daily lines: a real yyyy-MM-dd date."""
    _, pattern, fmt = DATE_LAYOUTS[0]
    return parse_layout(strip_text(c), pattern, fmt)


def coerce_dates(df: DataFrame, col: str = "trade_date") -> DataFrame:
    """Add ``parsed_date`` and ``layout`` by trying each recognised layout.

    Unrecognised text gives NULL for both; nothing fails and the text is kept.
    """
    text = strip_text(col)
    parsed = F.coalesce(*[parse_layout(text, p, f) for _, p, f in DATE_LAYOUTS])
    layout = F.lit(None).cast("string")
    for label, p, f in reversed(DATE_LAYOUTS):
        layout = F.when(parse_layout(text, p, f).isNotNull(), F.lit(label)).otherwise(layout)
    return df.withColumns({"parsed_date": parsed, "layout": layout})


def forward_fill(df: DataFrame, keys: Sequence[str], ts: str, cols: Sequence[str]) -> DataFrame:
    """Each NULL takes the latest earlier non-null value of its column in the series.

    Leading NULLs stay NULL; non-null values never change.
    """
    w = Window.partitionBy(*keys).orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def interpolate(df: DataFrame, keys: Sequence[str], ts: str, cols: Sequence[str]) -> DataFrame:
    """Linear interpolation by row position, not by time.

    A NULL between non-null values at positions i < j takes the straight-line
    value between them; trailing NULLs take the last value; leading NULLs stay.
    The next non-null value comes from a running frame in descending order, so
    the work stays linear in the series length.
    """
    up = Window.partitionBy(*keys).orderBy(ts)
    down = Window.partitionBy(*keys).orderBy(F.col(ts).desc())
    back = up.rowsBetween(Window.unboundedPreceding, 0)
    ahead = down.rowsBetween(Window.unboundedPreceding, 0)
    rn = "__interp_rn"
    out = df.withColumn(rn, F.row_number().over(up))
    tmp = [rn]
    for c in cols:
        pp, pv, np_, nv = (f"__{c}_pp", f"__{c}_pv", f"__{c}_np", f"__{c}_nv")
        out = out.withColumns(
            {
                pp: F.last(F.when(F.col(c).isNotNull(), F.col(rn)), ignorenulls=True).over(back),
                pv: F.last(c, ignorenulls=True).over(back),
            }
        ).withColumns(
            {
                np_: F.last(F.when(F.col(c).isNotNull(), F.col(rn)), ignorenulls=True).over(ahead),
                nv: F.last(c, ignorenulls=True).over(ahead),
            }
        )
        tmp += [pp, pv, np_, nv]
    fills = {}
    for c in cols:
        pp, pv, np_, nv = (F.col(f"__{c}_pp"), F.col(f"__{c}_pv"), F.col(f"__{c}_np"), F.col(f"__{c}_nv"))
        line = pv + (nv - pv) * (F.col(rn) - pp) / (np_ - pp)
        fills[c] = (
            F.when(F.col(c).isNotNull(), F.col(c))
            .when(pv.isNotNull() & nv.isNotNull(), line)
            .when(pv.isNotNull(), pv)
        )
    return out.withColumns(fills).drop(*tmp)


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep only rows where every listed column holds a value (NaN is missing)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.filter(cond)


def _line_reason(date: Column) -> Column:
    """Why a line has no ``date``; NULL where it has one, without another look at its text."""
    text = strip_text("trade_date")
    return F.when(
        date.isNull(),
        F.when(F.col("trade_date").isNull(), "missing_date")
        .when(F.lower(text) == "date", "header_text")
        .when(~text.rlike(DATE_LAYOUTS[0][1]), "other_layout")
        .otherwise("not_a_date"),
    )


def valid_daily_lines(raw: DataFrame) -> DataFrame:
    """Daily lines whose date text is a real yyyy-MM-dd date, with ``bar_date``."""
    return raw.withColumn("bar_date", iso_trade_date("trade_date")).filter(F.col("bar_date").isNotNull())


def dropped_line_counts(raw: DataFrame) -> DataFrame:
    """Lines that cleaning drops, counted by reason: invalid dates, superseded loads and repeated lines.

    The lines are read once and counted by load; the rest works on those counts.
    """
    dated = raw.withColumn("bar_date", iso_trade_date("trade_date"))
    valid = F.col("bar_date").isNotNull()
    loads = dated.groupBy(
        _line_reason(F.col("bar_date")).alias("reason"), "bar_date", *[F.when(valid, F.col(c)).alias(c) for c in ("symbol", "loaded_at")]
    ).agg(F.count(F.lit(1)).alias("n"))
    bars = loads.groupBy("reason", "symbol", "bar_date").agg(
        F.sum("n").alias("n"), F.max_by("n", F.struct("loaded_at")).alias("newest")
    )
    totals = bars.groupBy("reason").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") - F.col("newest")).alias("older"), F.sum(F.col("newest") - 1).alias("copies")
    )

    def counted(reason: Column, n: str) -> Column:
        return F.struct(reason.alias("reason"), F.col(n).alias("n_lines"))

    valid = F.array(counted(F.lit("superseded_load"), "older"), counted(F.lit("repeated_line"), "copies"))
    return totals.select(F.inline(F.when(F.col("reason").isNull(), valid).otherwise(F.array(counted(F.col("reason"), "n")))))


def latest_daily_lines(raw: DataFrame) -> DataFrame:
    """One line per (symbol, bar_date): the one from the latest load.

    An aggregate rather than a ranking window, so Spark combines map-side and
    shuffles one row per key and map task.  Lines that share a load and date
    text are copies, so picking each measure by the same order is exact, and
    a measure no later step reads is pruned from the scan.
    """
    valid = valid_daily_lines(raw)
    order = F.struct("loaded_at", "trade_date")
    latest = F.max("loaded_at").alias("loaded_at")
    return valid.groupBy("symbol", "bar_date").agg(*[F.max_by(c, order).alias(c) for c in BAR_MEASURES], latest)


def restatements(raw: DataFrame) -> DataFrame:
    """Every measure that a later load changed, against the load before it that has the same bar.

    ``rebuild_from`` is the symbol's earliest changed date: features from there
    on are out of date.  Repeated lines of a load count once.
    """
    lines = valid_daily_lines(raw).groupBy("symbol", "bar_date", "loaded_at").agg(
        *[F.max_by(c, "trade_date").cast("double").alias(c) for c in BAR_MEASURES]
    )
    loads = Window.partitionBy("symbol", "bar_date").orderBy("loaded_at")
    compared = lines.withColumn("before", F.lag(F.struct("loaded_at", *BAR_MEASURES)).over(loads)).filter("before is not null")
    values = F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(f"before.{c}").alias("old_value"), F.col(c).alias("new_value")) for c in BAR_MEASURES
    ])
    changed = compared.select(
        "symbol", "bar_date", "loaded_at", F.col("before.loaded_at").alias("previous_loaded_at"), F.inline(values)
    ).filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    return changed.select(
        "symbol", "bar_date", "loaded_at", "measure", "previous_loaded_at", "old_value", "new_value",
        safe_div(F.lit(100.0) * (F.col("new_value") - F.col("old_value")), "old_value").alias("change_pct"),
        F.min("bar_date").over(Window.partitionBy("symbol")).alias("rebuild_from"),
    )


def clean_daily_bars(raw: DataFrame, fill: str = "forward") -> DataFrame:
    """Validated, deduplicated, gap-filled daily bars, one per (symbol, bar_date).

    ``fill`` is 'forward' (carry the last value) or 'linear' (interpolate by
    row position).  Volume becomes double.
    """
    bars = latest_daily_lines(raw).withColumn("volume", F.col("volume").cast("double"))
    if fill == "forward":
        bars = forward_fill(bars, ["symbol"], "bar_date", BAR_MEASURES)
    elif fill == "linear":
        bars = interpolate(bars, ["symbol"], "bar_date", BAR_MEASURES)
    elif fill != "none":
        raise ValueError(f"unknown fill {fill!r}")
    return bars.select("symbol", "bar_date", *BAR_MEASURES)


def latest_fetch(raw: DataFrame) -> DataFrame:
    """For each (symbol, bar_time), the row of the latest poll.

    Rows of one poll for a bar are copies, so picking each column by the
    fetch time is exact (and lets unused columns be pruned from the scan).
    """
    cols = [c for c in raw.columns if c not in ("symbol", "bar_time", "fetched_at")]
    return raw.groupBy("symbol", "bar_time").agg(
        *[F.max_by(c, F.col("fetched_at")).alias(c) for c in cols], F.max("fetched_at").alias("fetched_at")
    )


def localize_bars(df: DataFrame, wall: str = "bar_time") -> DataFrame:
    """Add ``bar_ts`` and ``session_date`` from the bar time.

    A naive time (``timestamp_ntz``) is New York wall-clock time and becomes
    its UTC instant; a time that already is an instant (``timestamp``) is
    kept as it is, with the session date taken in New York.
    """
    from pyspark.sql import types as T

    from candela.functions.columns import instant_to_wall

    if isinstance(df.schema[wall].dataType, T.TimestampType):
        return df.withColumns({"bar_ts": F.col(wall), "session_date": instant_to_wall(wall).cast("date")})
    return df.withColumns(
        {"bar_ts": ny_wall_to_instant(wall), "session_date": F.col(wall).cast("date")}
    )


def halted(df: DataFrame) -> Column:
    cond = F.lit(False)
    for c in PRICE_COLUMNS:
        cond = cond | F.col(c).isNull()
    return cond


MINUTE_BAR_COLUMNS = (
    "symbol", "bar_ts", "session_date", "open", "high", "low", "close", "volume", "fetched_at",
)


def polled_minute_bars(raw: DataFrame) -> DataFrame:
    """Latest fetch of every minute bar, localised; halted rows still included."""
    bars = localize_bars(latest_fetch(raw)).withColumn("volume", F.col("volume").cast("double"))
    return bars.select(*MINUTE_BAR_COLUMNS)


def accepted_minute_bars(raw: DataFrame) -> DataFrame:
    """The accepted minute bars: latest fetch, localised, halted rows removed."""
    bars = polled_minute_bars(raw)
    return bars.filter(~halted(bars))

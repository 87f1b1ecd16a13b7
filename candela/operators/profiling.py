"""Profiling of tables and measures: shapes, gaps, repeats, spreads, outliers.

Profiling only reports; it never changes data.  Per-measure statistics
unpivot the measures into long rows (one per input row and measure) and run
one aggregation by group and measure, combined map-side, so the number of
Spark jobs does not grow with the number of columns and each aggregate stays
small enough for whole-stage code generation.
Statistics that need a per-group threshold (outlier fences, histogram bins,
kernel grids) join the small per-group table back to the values.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.functions.columns import NEW_YORK, instant_to_wall, safe_div
from candela.operators.quantiles import exact_quantiles
from candela.sources.sinks import checkpointed


def _unpivot(wide: DataFrame, keys: Sequence[str], cols: Sequence[str], stats: Sequence[str]) -> DataFrame:
    """Turn ``<col>__<stat>`` columns into one row per column with a field per stat."""
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), *[F.col(f"`{c}__{s}`").alias(s) for s in stats])
            for c in cols
        ]
    )
    return wide.select(*keys, F.inline(rows))


def long_values(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """``(keys, column_name, value)`` with one row per input row and measure (NULLs kept)."""
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols]
    )
    return df.select(*keys, F.inline(rows))


# --------------------------------------------------------------- table level


def table_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count, column count, and each column's position and type, per table.

    The counts of all tables are one Spark job (a union of global counts).
    """
    spark = next(iter(tables.values())).sparkSession
    counts = None
    meta = []
    for name, df in tables.items():
        c = df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("table_name", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
        for i, f in enumerate(df.schema.fields, start=1):
            meta.append((name, f.name, i, len(df.schema.fields), f.dataType.simpleString()))
    schema = "table_name string, column_name string, position int, n_columns int, spark_type string"
    cols = spark.createDataFrame(meta, schema)
    return cols.join(counts, "table_name").select(
        "table_name", "column_name", "position", "n_rows", "n_columns", "spark_type"
    )


def _missing(c: str, dtype: T.DataType) -> Column:
    miss = F.col(f"`{c}`").isNull()
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        miss = miss | F.isnan(F.col(f"`{c}`"))
    return miss


def missing_values(df: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Missing count and percentage of every non-key column, per group (NaN is missing)."""
    cols = [f for f in df.schema.fields if f.name not in keys]
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(_missing(f.name, f.dataType)).alias(f"{f.name}__n_missing") for f in cols]
    wide = df.groupBy(*keys).agg(*aggs)
    out = _unpivot(wide, [*keys, "n_rows"], [f.name for f in cols], ["n_missing"])
    return out.withColumn("pct_missing", F.lit(100.0) * F.col("n_missing") / F.col("n_rows")).select(
        *keys, "column_name", "n_rows", "n_missing", "pct_missing"
    )


def duplicate_count(df: DataFrame) -> DataFrame:
    """n_rows, n_distinct and n_duplicates, comparing whole rows (NULL equals NULL).

    Grouping by every column combines repeats map-side before the shuffle.
    """
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
    ).withColumn("n_duplicates", F.col("n_rows") - F.col("n_distinct"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Every distinct row occurring at least twice, with ``extra_copies``."""
    return (
        df.groupBy(*[F.col(f"`{c}`") for c in df.columns])
        .agg(F.count(F.lit(1)).alias("__n"))
        .filter(F.col("__n") > 1)
        .withColumn("extra_copies", F.col("__n") - 1)
        .drop("__n")
    )


# ---------------------------------------------------------- measure summaries

def _summary(x: Column) -> list[Column]:
    return [F.avg(x).alias("mean"), F.stddev_samp(x).alias("stddev"), F.min(x).alias("min"), F.max(x).alias("max")]


def summary_stats(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Mean, sample deviation, min and max of each measure, per group."""
    vals = long_values(df, keys, cols)
    return vals.groupBy(*keys, "column_name").agg(*_summary(F.col("value")))


def describe(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles per measure."""
    x = F.col("value")
    out = long_values(df, keys, cols).groupBy(*keys, "column_name").agg(
        F.count(x).alias("count"), *_summary(x), F.percentile(x, [0.25, 0.5, 0.75]).alias("q")
    )
    return out.select(
        *keys, "column_name", "count", "mean", "stddev", "min",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max",
    )


def quartile_table(
    values: DataFrame, keys: Sequence[str], exact: bool = True, accuracy: int = 10000, large_groups: bool = False
) -> DataFrame:
    """Per group of long values: n_lines (rows, NULLs included), n_values, q1, median, q3.

    ``exact`` uses interpolated quantiles; otherwise a quantile sketch whose
    answers are observed values within a rank error of ``n/accuracy``.
    Exact quartiles hold a group's distinct values in one task, which suits
    bars; ``large_groups`` finds the same ones in two passes without that.
    """
    v, quartiles = F.col("value"), [0.25, 0.5, 0.75]
    if exact and large_groups:
        found = exact_quantiles(values, keys, quartiles)
    else:
        q = F.percentile(v, quartiles) if exact else F.percentile_approx(v, quartiles, accuracy)
        found = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_lines"), F.count(v).alias("n_values"), q.alias("q"))
    return found.select(*keys, "n_lines", "n_values", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))


def with_fences(quartiles: DataFrame, k: float = 1.5) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return quartiles.withColumns(
        {"iqr": iqr, "lower": F.col("q1") - F.lit(k) * iqr, "upper": F.col("q3") + F.lit(k) * iqr}
    )


def iqr_outliers(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    k: float = 1.5,
    exact: bool = True,
    accuracy: int = 10000,
    large_groups: bool = False,
) -> DataFrame:
    """Fences ``q1 - k*iqr`` and ``q3 + k*iqr`` and the values strictly outside them.

    ``pct_outliers`` is over all the group's rows, NULLs included.
    """
    gk = [*keys, "column_name"]
    vals = long_values(df, keys, cols)
    # both the count and the result need the quartiles, which are found once
    fences = checkpointed(with_fences(quartile_table(vals, gk, exact, accuracy, large_groups), k))
    limits = fences.select(*gk, "lower", "upper")
    if large_groups:  # the fences go to the values, so that no task gets all of a group
        limits = F.broadcast(limits)
    outside = (
        vals.join(limits, gk)
        .groupBy(*gk)
        .agg(F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))).alias("n_outliers"))
    )
    out = fences.join(outside, gk, "left").withColumn(
        "n_outliers", F.when(F.col("n_values") > 0, F.coalesce("n_outliers", F.lit(0)))
    )
    out = out.withColumn("pct_outliers", F.lit(100.0) * F.col("n_outliers") / F.col("n_lines"))
    cols_out = [*gk] + (["n_values"] if not exact else []) + ["q1", "q3", "iqr", "lower", "upper", "n_outliers", "pct_outliers"]
    return out.select(*cols_out)


def outlier_rows(
    lines: DataFrame,
    fences: DataFrame,
    keys: Sequence[str],
    ids: Sequence[str],
    cols: Sequence[str],
) -> DataFrame:
    """Each (row, measure) whose value lies strictly outside its group's fences."""
    gk = [*keys, "column_name"]
    vals = long_values(lines, [*keys, *[i for i in ids if i not in keys]], cols)
    return (
        vals.join(fences.select(*gk, "lower", "upper"), gk)
        .filter((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")))
        .select(*keys, *[i for i in ids if i not in keys], "column_name", "value", "lower", "upper")
    )


def correlation_matrix(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, over rows where both are present.

    Each row emits its unordered column pairs (pairs of columns, never of
    rows); one aggregation by group and pair then gives the ``regr_*``
    co-moments, which skip incomplete pairs.  Each unordered pair is computed
    once and emitted in both orders, so the matrix is exactly symmetric.
    NULL with fewer than 2 pairs or a constant column.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    rows = F.array(
        *[
            F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
            for a, b in pairs
        ]
    )
    agg = df.select(*keys, F.inline(rows)).groupBy(*keys, "a", "b").agg(
        F.regr_count("y", "x").alias("n"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
    )
    n, sxx, syy = F.col("n"), F.col("sxx"), F.col("syy")
    r = safe_div(F.col("sxy"), F.sqrt(sxx * syy))
    corr = F.when(F.col("a") == F.col("b"), F.when((n >= 2) & (sxx > 0), F.lit(1.0))).otherwise(
        F.when((n >= 2) & (sxx > 0) & (syy > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    )
    orders = F.array(*[F.struct(F.col(x).alias("col_x"), F.col(y).alias("col_y")) for x, y in ("ab", "ba")])
    both = agg.select(*keys, n.alias("n_pairs"), corr.alias("corr"), F.inline(F.array_distinct(orders)))
    return both.select(*keys, "col_x", "col_y", "n_pairs", "corr")


def histogram(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Equal-width bins per measure with the automatic bin-count rule.

    Width is the smaller of the Freedman-Diaconis width ``2 iqr n^(-1/3)``
    (skipped when iqr is 0) and the Sturges width ``r/(log2 n + 1)``; a zero
    range gives one bin of width 1 around the value.  Empty bins are listed.
    """
    gk = [*keys, "column_name"]
    vals = long_values(df, keys, cols).filter(F.col("value").isNotNull())
    st = vals.groupBy(*gk).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("value").alias("vmin"),
        F.max("value").alias("vmax"),
        F.percentile("value", [0.25, 0.75]).alias("q"),
    )
    r = F.col("vmax") - F.col("vmin")
    iqr = F.col("q")[1] - F.col("q")[0]
    n = F.col("n").cast("double")
    sturges = r / (F.log2(n) + 1)
    fd = F.when(iqr > 0, F.lit(2.0) * iqr * F.pow(n, F.lit(-1.0 / 3.0)))
    width = F.least(fd, sturges)
    st = st.withColumn("bins", F.when(r == 0, F.lit(1)).otherwise(F.greatest(F.lit(1), F.ceil(r / width))).cast("int"))
    counted = (
        vals.join(st.select(*gk, "vmin", "vmax", "bins"), gk)
        .withColumn(
            "bin",
            F.when(F.col("vmax") == F.col("vmin"), F.lit(1)).otherwise(
                F.least(
                    F.col("bins"),
                    F.floor((F.col("value") - F.col("vmin")) / (F.col("vmax") - F.col("vmin")) * F.col("bins")) + 1,
                )
            ).cast("int"),
        )
        .groupBy(*gk, "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = st.select(*gk, "vmin", "vmax", "bins", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    rr = F.col("vmax") - F.col("vmin")
    grid = grid.withColumns(
        {
            "lower": F.when(rr == 0, F.col("vmin") - 0.5).otherwise(F.col("vmin") + (F.col("bin") - 1) * rr / F.col("bins")),
            "upper": F.when(rr == 0, F.col("vmin") + 0.5).otherwise(F.col("vmin") + F.col("bin") * rr / F.col("bins")),
        }
    )
    out = grid.join(counted, [*gk, "bin"], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))
    return out.select(*gk, "bin", "bins", "lower", "upper", "count")


#: The Gaussian kernel is 0 in double precision beyond so many bandwidths.
KERNEL_REACH = 39


def density(df: DataFrame, keys: Sequence[str], cols: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid from ``min - 3h`` to ``max + 3h``.

    Scott's bandwidth ``h = s * n^(-1/5)`` with the sample deviation ``s``.
    Each distinct value, weighted by how often it occurs, meets only the grid
    points that its kernel reaches; so a misprint far away, which widens the
    grid, doesn't multiply the work.  The kernel sums are one aggregation by
    grid point, combined map-side.
    """
    gk = [*keys, "column_name"]
    vals = long_values(df, keys, cols).filter(F.col("value").isNotNull())
    st = vals.groupBy(*gk).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"), F.min("value").alias("vmin"), F.max("value").alias("vmax")
    ).filter((F.col("n") >= 2) & (F.col("s") > 0))
    st = st.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    st = st.withColumns({"x0": F.col("vmin") - 3 * F.col("h"), "step": (F.col("vmax") - F.col("vmin") + 6 * F.col("h")) / (points - 1)})
    distinct = vals.groupBy(*gk, "value").agg(F.count(F.lit(1)).alias("copies"))
    near, reach = distinct.join(st.select(*gk, "h", "x0", "step"), gk), KERNEL_REACH * F.col("h")
    first = F.greatest(F.lit(0), F.floor((F.col("value") - reach - F.col("x0")) / F.col("step")))
    last = F.least(F.lit(points - 1), F.ceil((F.col("value") + reach - F.col("x0")) / F.col("step")))
    near = near.select(*gk, "value", "copies", "h", "x0", "step", F.explode(F.sequence(first, last)).alias("i"))
    z = (F.col("x0") + F.col("i") * F.col("step") - F.col("value")) / F.col("h")
    sums = near.groupBy(*gk, "i").agg(F.sum(F.col("copies") * F.exp(F.lit(-0.5) * z * z)).alias("ksum"))
    grid = st.select(*gk, "n", "h", "x0", "step", F.explode(F.sequence(F.lit(0), F.lit(points - 1)).cast("array<long>")).alias("i"))
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    return grid.join(sums, [*gk, "i"], "left").select(
        *gk,
        (F.col("i") + 1).cast("int").alias("point"),
        (F.col("x0") + F.col("i") * F.col("step")).alias("x"),
        (F.coalesce("ksum", F.lit(0.0)) * F.lit(norm) / (F.col("n") * F.col("h"))).alias("density"),
    )


def box_stats(df: DataFrame, keys: Sequence[str], cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the furthest values inside the fences, and flier count."""
    gk = [*keys, "column_name"]
    vals = long_values(df, keys, cols).filter(F.col("value").isNotNull())
    fences = with_fences(quartile_table(vals, gk, exact=True), k)
    v = F.col("value")
    whiskers = (
        vals.join(fences.select(*gk, "lower", "upper"), gk)
        .groupBy(*gk)
        .agg(
            F.min(F.when(v >= F.col("lower"), v)).alias("whisker_low"),
            F.max(F.when(v <= F.col("upper"), v)).alias("whisker_high"),
        )
    )
    fliers = (
        vals.join(whiskers, gk)
        .groupBy(*gk)
        .agg(F.count_if((v < F.col("whisker_low")) | (v > F.col("whisker_high"))).alias("n_fliers"))
    )
    return (
        fences.join(whiskers, gk).join(fliers, gk)
        .select(*gk, "q1", "median", "q3", "whisker_low", "whisker_high", "n_fliers")
    )


# ----------------------------------------------------------------- trade feed

# Issue labels of the trade-feed quality report, in report order.
TICK_ISSUES = ("replay", "null_price", "nonpositive_price", "null_size", "late", "outside_hours", "out_of_sequence")


def tick_flags(ticks: DataFrame, late_after_minutes: int = 10) -> DataFrame:
    """One row per tick_id with a boolean per issue and the replay count."""
    one = F.min_by(F.struct("symbol", "trade_ts", "price", "size", "conditions", "received_at"), F.col("received_at"))
    per = ticks.groupBy("tick_id").agg(one.alias("t"), (F.count(F.lit(1)) - 1).alias("replays"))
    wall = instant_to_wall("t.trade_ts", NEW_YORK)
    minutes = F.hour(wall) * 60 + F.minute(wall)
    return per.select(
        "tick_id",
        F.col("t.symbol").alias("symbol"),
        "replays",
        F.col("t.price").isNull().alias("null_price"),
        (F.col("t.price") <= 0).alias("nonpositive_price"),
        F.col("t.size").isNull().alias("null_size"),
        (F.col("t.received_at") > F.col("t.trade_ts") + F.expr(f"INTERVAL {late_after_minutes} MINUTES")).alias("late"),
        ((minutes < 9 * 60 + 30) | (minutes >= 16 * 60)).alias("outside_hours"),
        F.array_contains(F.col("t.conditions"), "Z").alias("out_of_sequence"),
    )


def tick_quality_report(ticks: DataFrame, late_after_minutes: int = 10) -> DataFrame:
    """Per symbol and issue: count (n > 0 only) and share of the symbol's distinct trades."""
    flags = tick_flags(ticks, late_after_minutes)
    aggs = [F.count(F.lit(1)).alias("n_ticks"), F.sum("replays").alias("replay")]
    aggs += [F.count_if(F.col(i)).alias(i) for i in TICK_ISSUES[1:]]
    wide = flags.groupBy("symbol").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i).alias("issue"), F.col(i).cast("bigint").alias("n")) for i in TICK_ISSUES])
    out = wide.select("symbol", "n_ticks", F.inline(rows)).filter(F.col("n") > 0)
    return out.select("symbol", "issue", "n", (F.col("n") / F.col("n_ticks")).alias("share"))

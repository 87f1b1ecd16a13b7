"""Evaluation of logged forecasts against actual closes.

Forecasts are paired with the close of their target date, then measured per
forecast series ``(run_id, model_name, symbol)``.  The residual is actual
minus predicted.  Each metric family is one aggregation; the report is one
window pass (for direction changes) followed by one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.columns import (
    MAE_THRESHOLDS,
    MAPE_THRESHOLDS,
    RMSE_THRESHOLDS,
    grade,
    safe_div,
)

SERIES = ("run_id", "model_name", "symbol")
PAIR_COLUMNS = (
    "run_id", "model_name", "symbol", "target_date", "horizon", "actual", "predicted",
    "lower", "upper", "residual",
)


def align_predictions(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """One pair per (run_id, model_name, symbol, target_date) with its actual close.

    Failed forecasts (NULL predicted) are dropped first; of the rest, the
    latest made_at (then largest forecast_id) wins, which also collapses
    logged-twice rows.  The pick is an aggregate, combined map-side; only then
    are the survivors joined to the bars, and forecasts without a bar drop out.
    """
    pick = F.max_by(
        F.struct("horizon", "predicted", "lower", "upper"), F.struct("made_at", "forecast_id")
    )
    best = (
        forecasts.filter(F.col("predicted").isNotNull())
        .groupBy(*SERIES, "target_date")
        .agg(pick.alias("f"))
    )
    actual = bars.filter(F.col("close").isNotNull()).select(
        "symbol", F.col("bar_date").alias("target_date"), F.col("close").alias("actual")
    )
    return (
        best.join(actual, ["symbol", "target_date"])
        .select(*SERIES, "target_date", "f.horizon", "actual", "f.predicted", "f.lower", "f.upper")
        .withColumn("residual", F.col("actual") - F.col("predicted"))
        .select(*PAIR_COLUMNS)
    )


def _r() -> Column:
    return F.col("actual") - F.col("predicted")


def error_aggregates() -> list[Column]:
    r = _r()
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(r)).alias("mae"),
        F.avg(r * r).alias("mse"),
        F.sqrt(F.avg(r * r)).alias("rmse"),
        (F.lit(100.0) * F.avg(F.when(F.col("actual") != 0, F.abs(r / F.col("actual"))))).alias("mape"),
    ]


def error_metrics(pairs: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """n, MAE, MSE, RMSE and MAPE (over non-zero actuals) per group."""
    return pairs.groupBy(*keys).agg(*error_aggregates())


def r2_aggregate() -> Column:
    r = _r()
    sst = F.var_pop("actual") * F.count(F.lit(1))
    return (F.lit(1.0) - safe_div(F.sum(r * r), F.when(F.var_pop("actual") > 0, sst))).alias("r2")


def r_squared(pairs: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """``1 - SSE/SST``; NULL when all actuals are equal.  Can be negative."""
    return pairs.groupBy(*keys).agg(r2_aggregate())


def with_direction_match(pairs: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """``match`` per pair after the first: sign of the actual change equals the
    sign of the predicted change (from the previous prediction)."""
    w = Window.partitionBy(*keys).orderBy("target_date")
    da = F.signum(F.col("actual") - F.lag("actual").over(w))
    dp = F.signum(F.col("predicted") - F.lag("predicted").over(w))
    return pairs.withColumn("match", F.when(da.isNotNull() & dp.isNotNull(), (da == dp).cast("int")))


def direction_aggregates() -> list[Column]:
    steps = F.count(F.lit(1)) - 1
    return [
        steps.alias("n_steps"),
        F.when(steps >= 1, F.lit(100.0) * F.sum("match") / steps).alias("directional_accuracy"),
    ]


def directional_accuracy(pairs: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    return with_direction_match(pairs, keys).groupBy(*keys).agg(*direction_aggregates())


def residual_aggregates() -> list[Column]:
    r = _r()
    return [
        F.count(F.lit(1)).alias("n"),
        F.min("actual").alias("actual_min"),
        F.max("actual").alias("actual_max"),
        F.min("predicted").alias("predicted_min"),
        F.max("predicted").alias("predicted_max"),
        F.avg(r).alias("residual_mean"),
        F.median(r).alias("residual_median"),
        F.stddev_pop(r).alias("residual_std"),
    ]


def residual_stats(pairs: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    return pairs.groupBy(*keys).agg(*residual_aggregates())


def prediction_band(pairs: DataFrame, k: float = 2.0, keys: Sequence[str] = SERIES) -> DataFrame:
    """Predicted plus and minus ``k`` population deviations of its series' residuals."""
    s = F.stddev_pop(_r()).over(Window.partitionBy(*keys))
    out = pairs.withColumn("__s", s).withColumns(
        {
            "band_lower": F.col("predicted") - F.lit(k) * F.col("__s"),
            "band_upper": F.col("predicted") + F.lit(k) * F.col("__s"),
        }
    )
    out = out.withColumn(
        "inside", (F.col("actual") >= F.col("band_lower")) & (F.col("actual") <= F.col("band_upper"))
    )
    return out.select(*keys, "target_date", "predicted", "band_lower", "band_upper", "inside")


def with_grades(metrics: DataFrame) -> DataFrame:
    return metrics.withColumns(
        {
            "mae_grade": grade("mae", MAE_THRESHOLDS),
            "rmse_grade": grade("rmse", RMSE_THRESHOLDS),
            "mape_grade": grade("mape", MAPE_THRESHOLDS),
        }
    )


REPORT_COLUMNS = (
    "run_id", "model_name", "symbol", "n_predictions", "rmse", "mae", "mape", "r2",
    "directional_accuracy", "actual_min", "actual_max", "predicted_min", "predicted_max",
    "residual_mean", "residual_median", "residual_std",
)


def evaluation_report(pairs: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Every metric of a forecast series in one row: one window, one aggregation."""
    m = with_direction_match(pairs, keys)
    aggs = error_aggregates() + [r2_aggregate()] + direction_aggregates() + residual_aggregates()[1:]
    out = m.groupBy(*keys).agg(*aggs).withColumnRenamed("n", "n_predictions")
    return out.select(*keys, *REPORT_COLUMNS[3:])


def model_leaderboard(pairs: DataFrame) -> DataFrame:
    """Model runs ranked by pooled RMSE (ties by run_id, then model_name).

    The ranking window is global, but it runs on the aggregated table, which
    holds one row per model run.
    """
    agg = pairs.groupBy("run_id", "model_name").agg(
        F.countDistinct("symbol").alias("n_symbols"),
        *[c for c in error_aggregates()],
    ).withColumnRenamed("n", "n_predictions")
    ranked = with_grades(agg).withColumn(
        "rank", F.row_number().over(Window.orderBy("rmse", "run_id", "model_name")).cast("int")
    )
    return ranked.select(
        "run_id", "model_name", "n_symbols", "n_predictions", "mae", "rmse", "mape",
        "mae_grade", "rmse_grade", "mape_grade", "rank",
    )


def horizon_report(pairs: DataFrame, bars: DataFrame) -> DataFrame:
    """Accuracy of each model run by forecast horizon, all symbols together.

    ``skill`` compares with an unchanged price: the close ``horizon`` bars
    before the target's.  ``interval_coverage`` is the share of actual values
    inside their forecast interval, where there is one.
    """
    numbered = bars.select("symbol", "bar_date", "close", F.row_number().over(Window.partitionBy("symbol").orderBy("bar_date")).alias("rn"))
    target = numbered.select("symbol", F.col("bar_date").alias("target_date"), F.col("rn").alias("target_rn"))
    earlier = numbered.select("symbol", F.col("rn").alias("naive_rn"), F.col("close").alias("naive"))
    known = (
        pairs.join(target, ["symbol", "target_date"])
        .withColumn("naive_rn", F.col("target_rn") - F.col("horizon"))
        .join(earlier, ["symbol", "naive_rn"], "left")
    )
    inside = (F.col("lower") <= F.col("actual")) & (F.col("actual") <= F.col("upper"))
    limits = F.col("lower").isNotNull() & F.col("upper").isNotNull()
    own = F.sqrt(F.avg(F.when(F.col("naive").isNotNull(), _r() * _r())))
    unchanged = F.sqrt(F.avg((F.col("actual") - F.col("naive")) ** 2))
    return known.groupBy("run_id", "model_name", "horizon").agg(
        *error_aggregates(),
        F.avg(_r()).alias("bias"),
        F.avg(F.when(limits, inside.cast("double"))).alias("interval_coverage"),
        (F.lit(1.0) - safe_div(own, unchanged)).alias("skill"),
    ).drop("mse")


def error_intervals(pairs: DataFrame, replicates: int = 1000, seed: int = 42, level: float = 0.95) -> DataFrame:
    """Mean absolute and root mean squared error of each run, with intervals from a block bootstrap by week.

    Errors of one week go together: a replicate draws as many weeks as there
    are, with replacement.  Draws follow from a hash of the seed, the replicate
    and the draw, so reruns agree.  Pairs are summed by week first, and a run's
    replicates are dealt out over tasks.
    """
    run = ["run_id", "model_name"]
    r = _r()
    weekly = pairs.groupBy(*run, F.date_trunc("week", "target_date").alias("week")).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(F.abs(r)).alias("absolute"), F.sum(r * r).alias("squared")
    )
    weeks = F.sort_array(F.collect_list(F.struct("week", "n", "absolute", "squared")))
    runs = weekly.groupBy(*run).agg(weeks.alias("weeks"), F.sum("n").alias("n"), F.sum("absolute").alias("absolute"), F.sum("squared").alias("squared"))
    spread = runs.select(*run, "weeks", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("b")).repartition(*run, "b")
    m = F.size("weeks")
    text = lambda i: F.concat_ws("|", F.lit(str(seed)), F.col("b").cast("string"), i.cast("string"))
    share = lambda i: F.conv(F.substring(F.md5(text(i)), 1, 8), 16, 10).cast("double") / F.lit(2.0**32)
    drawn = F.transform(F.sequence(F.lit(0), m - 1), lambda i: F.get("weeks", F.floor(m * share(i)).cast("int")))
    spread = spread.select(*run, drawn.alias("drawn"))
    total = lambda field: F.aggregate("drawn", F.lit(0.0), lambda sum_, week: sum_ + week[field])
    measures = {"mae": lambda n, a, s: a / n, "rmse": lambda n, a, s: F.sqrt(s / n)}
    tails = [(1 - level) / 2, (1 + level) / 2]
    limits = spread.groupBy(*run).agg(
        *[F.percentile(of(total("n"), total("absolute"), total("squared")), tails).alias(f"{name}_limits") for name, of in measures.items()]
    )
    columns = []
    for name, of in measures.items():
        columns += [of(F.col("n"), F.col("absolute"), F.col("squared")).alias(name)]
        columns += [F.col(f"{name}_limits")[i].alias(f"{name}_{side}") for i, side in enumerate(("lower", "upper"))]
    return runs.join(limits, run).select(*run, F.col("n").cast("long").alias("n_pairs"), m.cast("long").alias("n_weeks"), *columns)

"""Model preparation and linear price models, per series.

Splits, scalers and sequence windows are window expressions over the series
partition.  The linear model is fitted per symbol from distributed moments:
one aggregation (combined map-side) produces counts, means and population
co-moments of the features and the target, Spark's numerically stable
co-moment aggregates; each symbol's small normal system is then solved on an
executor by a pandas function that sees one row per symbol.  No bar row is
ever collected, and scoring is a native dot product.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.columns import seeded_split
from candela.runtime import ship_package
from candela.sources.sinks import checkpoint_root, checkpointed

# Candidate inputs of the same-bar linear close model, in model order.
LINEAR_FEATURES = (
    "open", "high", "low", "volume", "returns", "log_returns", "price_range", "price_range_pct",
    "sma_5", "sma_20", "ema_5", "ema_20", "rsi",
)

# Inputs of the sequence model, in window order.
SEQUENCE_FEATURES = (
    "returns", "log_returns", "price_range_pct", "sma_5", "sma_20", "ema_5", "ema_20", "rsi",
    "bb_upper", "bb_lower", "k_line", "d_line", "volume_sma_5", "volume_ratio", "macd",
    "macd_signal", "daily_volatility", "atr",
)


def with_random_split(df: DataFrame, seed: int = 42, train_fraction: float = 0.8, key: str = "symbol", ts: str = "bar_date") -> DataFrame:
    """``split`` from the md5 of ``'SEED|SYMBOL|yyyy-MM-dd'``; order- and partition-free."""
    text = F.concat(F.col(key), F.lit("|"), F.col(ts).cast("string"))
    return df.withColumn("split", seeded_split(seed, text, train_fraction))


def with_time_split(df: DataFrame, keys: Sequence[str] = ("symbol",), ts: str = "bar_date", train_fraction: float = 0.8) -> DataFrame:
    """``rn`` by time and ``split``: the first ``floor(f*n)`` rows train, the rest test."""
    w = Window.partitionBy(*keys).orderBy(ts)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return df.withColumn("rn", F.row_number().over(w).cast("bigint")).withColumn(
        "split", F.when(F.col("rn") <= F.floor(n * F.lit(train_fraction)), "train").otherwise("test")
    )


def nonzero_features(df: DataFrame, features: Sequence[str] = LINEAR_FEATURES, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Per group and feature, the sum (NULLs ignored) and whether it is non-zero."""
    wide = df.groupBy(*keys).agg(*[F.sum(f).alias(f) for f in features])
    rows = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("total")) for f in features])
    out = wide.select(*keys, F.inline(rows))
    return out.withColumn("kept", F.coalesce(F.col("total") != 0, F.lit(False)))


def _moments(use: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Per symbol in one aggregation: which features have a non-zero sum over
    all rows, and the training rows' count, means and packed population
    co-moments of features and label."""
    cols = list(features) + [label]
    tr = F.col("split") == "train"
    x = {c: F.when(tr, F.col(c)) for c in cols}
    cov = [F.covar_pop(x[a], x[b]) for i, a in enumerate(cols) for b in cols[i:]]
    return use.groupBy("symbol").agg(
        F.array(*[(F.coalesce(F.sum(f), F.lit(0.0)) != 0) for f in features]).alias("kept"),
        F.count_if(tr).alias("n_train"),
        F.array(*[F.avg(x[c]) for c in cols]).alias("means"),
        F.array(*cov).alias("cov"),
    )


def _solve(frames: Iterator[pd.DataFrame], n_feat: int, rcond: float, keys: tuple[str, ...] = ("symbol",)) -> Iterator[pd.DataFrame]:
    """Least squares per row of moments: standardised normal equations,
    pseudo-inverse by eigen-decomposition (exact collinearity has no unique
    coefficients; predictions are unique)."""
    k = n_feat + 1
    iu = np.triu_indices(k)
    for pdf in frames:
        coefs, icepts = [], []
        for means, cov, kept in zip(pdf["means"], pdf["cov"], pdf["kept"]):
            m = np.asarray(means, dtype=float)
            full = np.zeros((k, k))
            full[iu] = np.asarray(cov, dtype=float)
            full = full + np.triu(full, 1).T
            cxx, cxy = full[:n_feat, :n_feat], full[:n_feat, n_feat]
            use = np.array([bool(x) for x in kept]) & (np.diag(cxx) > 0)
            beta = np.zeros(n_feat)
            if use.any():
                sd = np.sqrt(np.diag(cxx)[use])
                r = cxx[np.ix_(use, use)] / np.outer(sd, sd)
                rv = cxy[use] / sd
                w, v = np.linalg.eigh(r)
                keep = w > rcond * max(w.max(), 0.0)
                inv = (v[:, keep] / w[keep]) @ v[:, keep].T
                beta[use] = (inv @ rv) / sd
            coefs.append(beta.tolist())
            icepts.append(float(m[n_feat] - beta @ m[:n_feat]))
        yield pd.DataFrame(
            {k: pdf[k] for k in keys} | {"kept": pdf["kept"], "coefficients": coefs, "intercept": icepts}
        )


def linear_prediction(coef: str, features: Sequence[str], intercept: str = "intercept") -> Column:
    """``intercept + sum(coef[i] * feature_i)`` with a coefficient array column."""
    expr = F.col(intercept)
    for i, f in enumerate(features):
        expr = expr + F.col(coef)[i] * F.col(f)
    return expr


def fit_linear(
    rows: DataFrame,
    features: Sequence[str] = LINEAR_FEATURES,
    label: str = "close",
    min_train: int = 30,
    rcond: float = 1e-10,
) -> tuple[DataFrame, DataFrame]:
    """Fit per symbol on rows with ``split`` in {train, test}.

    Features whose sum over the symbol's rows is 0 are dropped, and rows with
    a missing input are not used.  Returns ``(models, metrics)``: models has
    ``symbol, features, coefficients, intercept`` (kept features only) and
    metrics has ``symbol, features, n_train, n_test, test_rmse, train_r2``.
    """
    ship_package(rows.sparkSession)
    checkpoint_root(rows.sparkSession)
    feats = list(features)
    # A feature without any value, or one that adds up to 0, is no input of its
    # symbol's model: it becomes 0 here, so its gaps cost no rows.
    sums = rows.filter(F.col(label).isNotNull()).groupBy(F.col("symbol").alias("__of")).agg(*[F.sum(f).alias(f"__sum_{f}") for f in feats])
    summed = rows.join(sums, F.col("symbol") == F.col("__of"))
    rows = summed.withColumns({f: F.when(F.coalesce(F.col(f"__sum_{f}"), F.lit(0.0)) == 0, F.lit(0.0)).otherwise(F.col(f).cast("double")) for f in feats})
    complete = F.col(label).isNotNull()
    for f in feats:
        complete = complete & F.col(f).isNotNull()
    # The design rows are read twice (moments, then scoring): checkpoint them
    # once so the feature windows behind them run a single time.
    use = rows.filter(complete).select("symbol", "split", label, *feats).checkpoint(eager=True)
    mom = _moments(use, feats, label).filter(F.col("n_train") >= min_train)
    schema = "symbol string, kept array<boolean>, coefficients array<double>, intercept double"
    fitted = mom.mapInPandas(lambda it: _solve(it, len(feats), rcond), schema).checkpoint(eager=True)
    scored = use.join(fitted, "symbol").withColumn("__pred", linear_prediction("coefficients", feats))
    r = F.col(label) - F.col("__pred")
    is_train = F.col("split") == "train"
    metrics = scored.groupBy("symbol").agg(
        F.count_if(is_train).alias("n_train"),
        F.count_if(~is_train).alias("n_test"),
        F.sqrt(F.avg(F.when(~is_train, r * r))).alias("test_rmse"),
        F.sum(F.when(is_train, r * r)).alias("__sse"),
        (F.var_pop(F.when(is_train, F.col(label))) * F.count_if(is_train)).alias("__sst"),
    ).filter(F.col("n_test") > 0)
    names = F.array(*[F.lit(f) for f in feats])
    kept_names = F.transform(
        F.filter(F.arrays_zip(names.alias("f"), F.col("kept").alias("k")), lambda z: z["k"]), lambda z: z["f"]
    )
    kept_coefs = F.transform(
        F.filter(F.arrays_zip(F.col("coefficients").alias("c"), F.col("kept").alias("k")), lambda z: z["k"]),
        lambda z: z["c"],
    )
    models = fitted.join(metrics.select("symbol"), "symbol").select(
        "symbol", kept_names.alias("features"), kept_coefs.alias("coefficients"), "intercept"
    )
    out = metrics.join(fitted.select("symbol", kept_names.alias("features")), "symbol").select(
        "symbol",
        "features",
        "n_train",
        "n_test",
        "test_rmse",
        (F.lit(1.0) - F.try_divide(F.col("__sse"), F.when(F.col("__sst") > 0, F.col("__sst")))).alias("train_r2"),
    )
    return models, out


def fit_all_rows(
    rows: DataFrame, features: Sequence[str], label: str = "close", min_train: int = 30, rcond: float = 1e-10
) -> DataFrame:
    """Least squares per symbol on all its rows that hold every input, without a test part.

    Returns ``symbol, features, coefficients, intercept, n_train``; features
    whose sum is 0 are left out, and symbols with fewer rows than ``min_train``.
    """
    ship_package(rows.sparkSession)
    feats = list(features)
    complete = rows.select("symbol", F.lit("train").alias("split"), label, *feats).dropna(subset=[label, *feats])
    moments = _moments(complete, feats, label).filter(F.col("n_train") >= min_train)
    schema = "symbol string, n_train long, kept array<boolean>, coefficients array<double>, intercept double"
    fitted = moments.mapInPandas(lambda it: _solve(it, len(feats), rcond, ("symbol", "n_train")), schema)
    used = F.filter(
        F.arrays_zip(F.array(*[F.lit(f) for f in feats]).alias("feature"), F.col("coefficients").alias("value"), F.col("kept").alias("kept")),
        lambda z: z["kept"],
    )
    return fitted.withColumn("used", used).select(
        "symbol", F.col("used.feature").alias("features"), F.col("used.value").alias("coefficients"), "intercept", "n_train"
    )


def next_close_steps(rows: DataFrame, features: Sequence[str] = LINEAR_FEATURES) -> DataFrame:
    """Each bar's features with the next bar's date and close as ``target_date`` and ``actual``, and its own close as ``naive``.

    Rows that miss an input take no part, unless the symbol has no value of it at all.
    """
    order, whole = Window.partitionBy("symbol").orderBy("bar_date"), Window.partitionBy("symbol")
    feats = list(features)
    inputs = [F.when(F.count(f).over(whole) == 0, 0.0).otherwise(F.col(f).cast("double")).alias(f) for f in feats if f != "close"]
    return rows.select(
        "symbol", "bar_date", F.col("close").alias("naive"), *inputs,
        F.lead("bar_date").over(order).alias("target_date"), F.lead("close").over(order).alias("actual"),
    ).dropna(subset=["target_date", "actual", *feats])


def walk_forward(
    rows: DataFrame, features: Sequence[str] = LINEAR_FEATURES, min_train: int = 60, rcond: float = 1e-10
) -> DataFrame:
    """Forecasts of each symbol's next close by a linear model refitted every month on all earlier targets.

    A running window gives the moments of all rows before each month, so every
    row is read once however many months follow.  A month with fewer than
    ``min_train`` fitted rows has no forecasts.  Rows that miss an input take
    no part, unless the symbol has no value of it at all.
    """
    ship_package(rows.sparkSession)
    checkpoint_root(rows.sparkSession)
    order, feats = Window.partitionBy("symbol").orderBy("bar_date"), list(features)
    steps = next_close_steps(rows, feats)
    steps = steps.withColumn("month", F.year("target_date") * 12 + F.month("target_date")).checkpoint(eager=True)

    earlier = Window.partitionBy("symbol").orderBy("month").rangeBetween(Window.unboundedPreceding, -1)
    cols = [*feats, "actual"]
    first = F.lag("month").over(order).eqNullSafe(F.col("month"))
    moments = steps.select(
        "symbol", "month", (~first).alias("first"), F.count(F.lit(1)).over(earlier).alias("n_train"),
        F.array(*[F.avg(c).over(earlier) for c in cols]).alias("means"),
        F.array(*[F.covar_pop(a, b).over(earlier) for i, a in enumerate(cols) for b in cols[i:]]).alias("cov"),
        F.array(*[F.lit(True) for _ in feats]).alias("kept"),
    ).filter(F.col("first") & (F.col("n_train") >= min_train))
    keys = ("symbol", "month", "n_train")
    schema = "symbol string, month int, n_train long, kept array<boolean>, coefficients array<double>, intercept double"
    fitted = moments.mapInPandas(lambda it: _solve(it, len(feats), rcond, keys), schema)
    return steps.join(fitted, ["symbol", "month"]).select(
        "symbol", "target_date", "bar_date", linear_prediction("coefficients", feats).alias("predicted"), "actual", "naive", "n_train"
    )


# ------------------------------------------------------------------- scaling


def with_scalers(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ("symbol",), split: str = "split") -> DataFrame:
    """Add ``<col>__mean`` and ``<col>__scale`` fitted on the training rows of each series.

    The scale is the population deviation, or 1 when that is 0.  The fit is
    a window aggregate over the series partition, so it needs no join.
    """
    w = Window.partitionBy(*keys)
    tr = F.col(split) == "train"
    out = {}
    for c in cols:
        x = F.when(tr, F.col(c))
        sd = F.stddev_pop(x).over(w)
        out[f"{c}__mean"] = F.avg(x).over(w)
        out[f"{c}__scale"] = F.when(sd == 0, F.lit(1.0)).otherwise(sd)
    return df.withColumns(out)


def scaler_table(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ("symbol",), split: str = "split") -> DataFrame:
    """One row per (series, column) with the training mean and scale."""
    tr = F.col(split) == "train"
    aggs = []
    for c in cols:
        x = F.when(tr, F.col(c))
        aggs += [F.avg(x).alias(f"{c}__mean"), F.stddev_pop(x).alias(f"{c}__sd")]
    wide = df.groupBy(*keys).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__mean").alias("mean"),
                F.when(F.col(f"{c}__sd") == 0, F.lit(1.0)).otherwise(F.col(f"{c}__sd")).alias("scale"),
            )
            for c in cols
        ]
    )
    return wide.select(*keys, F.inline(rows))


#: Windows that one task returns, about.
TASK_WINDOWS = 3000


def sequence_windows(
    rows: DataFrame,
    features: Sequence[str] = SEQUENCE_FEATURES,
    target: str = "close",
    length: int = 60,
    train_fraction: float = 0.8,
    keys: Sequence[str] = ("symbol",),
    ts: str = "bar_date",
) -> DataFrame:
    """Windows of the ``length`` scaled rows before each target row.

    ``rows`` carry ``split`` from the chronological split of the series (the
    scalers are fitted on its training rows).  Windows are numbered
    ``seq_index = 1..n-length``; the first ``floor(f*(n-length))`` train, the
    rest validate.  Each window is an array of per-row arrays, oldest first.

    Every value is in ``length`` windows, so the result is far larger than the
    rows.  Many tasks return it, each with so few series that a file written
    from them keeps each value once in its dictionary.
    """
    rows = checkpointed(rows)
    rows = rows.repartition(rows.count() // TASK_WINDOWS + 1, *keys).sortWithinPartitions(*keys, ts)
    scaled = with_scalers(rows, [*features, target], keys)
    z = {c: (F.col(c) - F.col(f"{c}__mean")) / F.col(f"{c}__scale") for c in [*features, target]}
    w = Window.partitionBy(*keys).orderBy(ts)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    vec = F.array(*[z[c] for c in features])
    out = scaled.select(
        *keys,
        ts,
        F.row_number().over(w).alias("__rn"),
        n.alias("__n"),
        F.collect_list(vec).over(w.rowsBetween(-length, -1)).alias("window"),
        z[target].alias("target"),
    ).filter(F.col("__rn") > length)
    seq = (F.col("__rn") - length).cast("bigint")
    return out.select(
        *keys,
        ts,
        seq.alias("seq_index"),
        F.when(seq <= F.floor((F.col("__n") - length) * F.lit(train_fraction)), "train").otherwise("validation").alias("split"),
        "window",
        "target",
    )

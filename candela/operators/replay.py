"""Which model was in service at a bar, for any number of releases and withdrawals.

Releases of one scope (a symbol, or all of them) become periods that don't
overlap.  Bars and periods are then merged in one ordered window, where each
bar takes the last period that began before it, so no bar meets more than one
release of each scope.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.operators.indicators import MODEL_INPUTS
from candela.operators.scoring import with_prediction_errors

#: Scope of releases for every symbol; symbols are upper-case letters.
EVERY_SYMBOL = "*"
RELEASE = "struct<released_at:timestamp,release_id:bigint>"


def serving_periods(releases: pd.DataFrame) -> pd.DataFrame:
    """The release in service from each moment on that changes it, none included, for one scope."""
    waiting = sorted(zip(releases["released_at"], releases["release_id"], releases["withdrawn_at"]), reverse=True)
    moments = sorted({*releases["released_at"], *releases["withdrawn_at"].dropna()})
    active, rows, before = [], [], None
    for now in moments:
        while waiting and waiting[-1][0] <= now:
            released, number, withdrawn = waiting.pop()
            heapq.heappush(active, (-released.value, -number, released, withdrawn))
        while active and active[0][3] <= now:  # never true where it isn't withdrawn
            heapq.heappop(active)
        serving = -active[0][1] if active else None
        if serving != before:
            rows.append((releases["scope"].iloc[0], now, active[0][2] if active else pd.NaT, serving))
            before = serving
    frame = pd.DataFrame(rows, columns=["scope", "since", "released_at", "release_id"])
    return frame.astype({"release_id": "Int64", "since": "datetime64[us]", "released_at": "datetime64[us]"})


def last_period(moments: DataFrame, periods: DataFrame) -> DataFrame:
    """``scope`` and ``bar_ts`` with ``release``, the one that the last period up to then names, or null."""
    bars = moments.select("scope", "bar_ts", F.lit(1).alias("is_bar"), F.lit(None).cast(RELEASE).alias("release"))
    changes = periods.select("scope", F.col("since"), F.lit(0), F.struct("released_at", "release_id").cast(RELEASE))
    order = Window.partitionBy("scope").orderBy("bar_ts", "is_bar").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = bars.union(changes).withColumn("release", F.last("release", ignorenulls=True).over(order))
    return merged.filter("is_bar = 1").select("scope", "bar_ts", F.when(F.col("release.release_id").isNotNull(), F.col("release")).alias("release"))


def replay_scores(rows: DataFrame, releases: DataFrame) -> DataFrame:
    """Feature rows with the release in service at each, its prediction and errors.

    A release serves from ``released_at`` until ``withdrawn_at``; the latest of
    those in service scores a bar, ties going to the larger ``release_id``.
    Bars without any keep nulls.  ``releases`` holds valid models only.
    """
    scoped = releases.select(F.coalesce("symbol", F.lit(EVERY_SYMBOL)).alias("scope"), "release_id", "released_at", "withdrawn_at")
    periods = scoped.groupBy("scope").applyInPandas(serving_periods, "scope string, since timestamp, released_at timestamp, release_id long")
    own = last_period(rows.select(F.col("symbol").alias("scope"), "bar_ts"), periods.filter(F.col("scope") != EVERY_SYMBOL))
    # releases for every symbol are looked up once for each minute, not for each bar
    minutes = rows.select(F.lit(EVERY_SYMBOL).alias("scope"), "bar_ts").distinct()
    common = last_period(minutes, periods.filter(F.col("scope") == EVERY_SYMBOL)).select("bar_ts", F.col("release").alias("common"))
    chosen = own.join(common, "bar_ts").select(F.col("scope").alias("symbol"), "bar_ts", F.greatest("release", "common")["release_id"].alias("release_id"))

    weights = releases.select("release_id", "intercept", F.map_from_arrays("features", "coefficients").alias("weights"))
    predicted = F.col("intercept")
    for name in MODEL_INPUTS:
        weight = F.try_element_at("weights", F.lit(name))
        predicted = predicted + F.when(weight.isNull(), 0.0).otherwise(weight * F.col(name))
    scored = rows.join(chosen, ["symbol", "bar_ts"]).join(weights, "release_id", "left").withColumn("predicted_price", predicted)
    return with_prediction_errors(scored).drop("weights", "intercept")

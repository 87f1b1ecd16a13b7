"""The daily feature table kept current load by load.

Every load adds its latest lines and the feature rows that it recomputed, and
last, in one small file, from which date it rebuilt each symbol.  A stored row
is current unless a later load rebuilt its date, so no load touches what others
wrote, and one that stopped before its last write counts for nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.operators.cleaning import latest_daily_lines
from candela.operators.refresh import BAR_COLUMNS, refilled_bars, rebuild_dates, resumed_features
from candela.plans.common import FEATURE_TABLE_COLUMNS
from candela.sources.sinks import checkpointed, run_folder, table_exists, write_table
from candela.sources.tables import read_table

DOUBLES = ", ".join(f"{c} double" for c in FEATURE_TABLE_COLUMNS[2:])
SCHEMAS = {
    "features": f"symbol string, bar_date date, {DOUBLES}, refreshed_on date",
    "lines": "symbol string, bar_date date, open double, high double, low double, close double, volume double, loaded_at timestamp, refreshed_on date",
    "rebuilds": "symbol string, rebuild_from date, refreshed_on date",
}


def _stored(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    path = f"{out_dir}/{name}"
    if not table_exists(spark, path):
        return spark.createDataFrame([], T._parse_datatype_string(SCHEMAS[name]))
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_features(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current feature rows, each with the date of the load that computed it as ``refreshed_on``."""
    later = Window.partitionBy("symbol").orderBy("refreshed_on").rowsBetween(1, Window.unboundedFollowing)
    valid = _stored(spark, out_dir, "rebuilds").select("symbol", "refreshed_on", F.min("rebuild_from").over(later).alias("until"))
    rows = _stored(spark, out_dir, "features").join(valid, ["symbol", "refreshed_on"])
    return rows.filter("until is null or bar_date < until").select(*FEATURE_TABLE_COLUMNS, "refreshed_on")


def refresh_features(spark: SparkSession, raw: DataFrame, out_dir: str, day: dt.date) -> bool:
    """Bring the stored features up to date with the vendor lines loaded on ``day``.

    Days are given in order.  Returns False for a day that was finished before.
    """
    if table_exists(spark, f"{out_dir}/rebuilds/refreshed_on={day}/_SUCCESS"):
        return False
    new = latest_daily_lines(raw).withColumn("volume", F.col("volume").cast("double"))
    write_table(new.select("symbol", "bar_date", *BAR_COLUMNS, "loaded_at"), f"{out_dir}/lines/refreshed_on={day}")
    lines = _stored(spark, out_dir, "lines").filter(F.col("refreshed_on") <= F.lit(day))
    since = lines.filter(F.col("refreshed_on") == F.lit(day)).groupBy("symbol").agg(F.min("bar_date").alias("since"))
    latest = lines.join(since, "symbol").filter("bar_date >= since").groupBy("symbol", "bar_date").agg(
        F.max_by(F.struct(*BAR_COLUMNS), F.struct("loaded_at", "refreshed_on")).alias("line")
    )
    stored = read_features(spark, out_dir)
    bars = checkpointed(refilled_bars(latest.select("symbol", "bar_date", "line.*"), stored))
    rebuild = checkpointed(rebuild_dates(bars, stored))
    write_table(resumed_features(bars, stored, rebuild), f"{out_dir}/features/refreshed_on={day}")
    write_table(rebuild.coalesce(1), f"{out_dir}/rebuilds/refreshed_on={day}")
    return True


def daily_features_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The feature table after all days of vendor loads, one after the other."""
    out = run_folder(spark, "daily_features_refresh")
    raw = read_table(spark, root, "daily_bars")
    loaded = F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("loaded_at").cast("timestamp_ntz")))
    for r in raw.select(loaded.alias("day")).distinct().orderBy("day").collect():
        refresh_features(spark, raw.filter(loaded == F.lit(r["day"])), out, r["day"])
    return read_features(spark, out)

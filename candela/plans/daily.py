"""Daily bars: cleaning jobs, profiling and offline indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.operators import indicators as ind
from candela.operators import profiling as prof
from candela.operators.adjustments import ACTIONS, misadjusted_closes
from candela.operators.backtest import backtest_signals
from candela.operators.cleaning import (
    BAR_MEASURES,
    clean_daily_bars,
    coerce_dates as coerce,
    drop_incomplete as drop_rows,
    dropped_line_counts,
    restatements,
)
from candela.operators.related import related_series
from candela.plans.common import FEATURE_TABLE_COLUMNS, clean_bars
from candela.sources.sinks import checkpointed, run_folder, write_table
from candela.sources.tables import nan_as_null, read_stored, read_table, table_path
from candela.sources.vendor import read_daily_folder

KEY = ["symbol"]
TS = "bar_date"


# ------------------------------------------------------------------ jobs


def run_daily_cleaning(spark: SparkSession, raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Clean vendor daily lines and profile them; write everything under ``out_dir``.

    Profiles of the raw lines (dropped lines by reason, missing values,
    sketched IQR outliers) are taken before filling; summary statistics and
    correlations after.  Returns the path of each written table.
    """
    paths = {n: f"{out_dir}/{n}" for n in ("dropped_lines", "missing_values", "outliers", "bars", "summary_stats", "correlations")}
    write_table(dropped_line_counts(raw), paths["dropped_lines"])
    write_table(prof.missing_values(raw), paths["missing_values"])
    write_table(prof.iqr_outliers(raw, KEY, BAR_MEASURES, exact=False), paths["outliers"])
    write_table(clean_daily_bars(raw, fill="forward"), paths["bars"])
    bars = spark.read.parquet(paths["bars"])
    write_table(prof.summary_stats(bars, KEY, BAR_MEASURES), paths["summary_stats"])
    write_table(prof.correlation_matrix(bars, KEY, BAR_MEASURES), paths["correlations"])
    return paths


def daily_bars_clean(spark: SparkSession, root: str) -> DataFrame:
    """Validated, deduplicated, forward-filled daily bars (written, then read back)."""
    paths = run_daily_cleaning(spark, read_table(spark, root, "daily_bars"), run_folder(spark, "daily_bars_clean"))
    return spark.read.parquet(paths["bars"]).select("symbol", "bar_date", *BAR_MEASURES)


def run_folder_cleaning(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Clean a folder of vendor CSV files like the daily table, and list the files rejected for missing columns."""
    lines, rejected = read_daily_folder(spark, folder)
    write_table(rejected, f"{out_dir}/rejected_files")
    return run_daily_cleaning(spark, checkpointed(lines), out_dir) | {"rejected_files": f"{out_dir}/rejected_files"}


def run_exact_cleaning(spark: SparkSession, raw: DataFrame, out_dir: str) -> dict[str, str]:
    """The exact variant: duplicate count, exact IQR summary, describe, interpolated bars."""
    paths = {n: f"{out_dir}/{n}" for n in ("duplicates", "outliers", "bars", "describe")}
    write_table(prof.duplicate_count(raw), paths["duplicates"])
    write_table(prof.iqr_outliers(raw, KEY, BAR_MEASURES, exact=True), paths["outliers"])
    write_table(clean_daily_bars(raw, fill="linear"), paths["bars"])
    bars = spark.read.parquet(paths["bars"])
    write_table(prof.describe(bars, KEY, BAR_MEASURES), paths["describe"])
    return paths


def daily_bars_clean_exact(spark: SparkSession, root: str) -> DataFrame:
    paths = run_exact_cleaning(spark, read_table(spark, root, "daily_bars"), run_folder(spark, "daily_bars_clean_exact"))
    return spark.read.parquet(paths["bars"]).select("symbol", "bar_date", *BAR_MEASURES)


#: Start of the error that ends a feature build over bars with a repeated key.
DUPLICATE_KEY = "symbol and bar_date are not unique"


def run_feature_build(spark: SparkSession, bars: DataFrame, out_path: str) -> str:
    """Derive the 22 zero-filled features and write the table; fails if a symbol has two bars of one date.

    The check looks at the row before in the order the features need anyway.
    """
    before = F.lag(TS).over(Window.partitionBy(*KEY).orderBy(TS))
    repeated = F.raise_error(F.concat(F.lit(f"{DUPLICATE_KEY}: "), F.col("symbol"), F.lit(" "), F.col(TS).cast("string")))
    checked = bars.withColumn(TS, F.when(before == F.col(TS), repeated.cast("date")).otherwise(F.col(TS)))
    write_table(ind.offline_features(checked, KEY, TS).select(*FEATURE_TABLE_COLUMNS), out_path)
    return out_path


def daily_features_build(spark: SparkSession, root: str) -> DataFrame:
    path = run_feature_build(spark, clean_bars(spark, root), run_folder(spark, "daily_features") + "/features")
    return spark.read.parquet(path).select(*FEATURE_TABLE_COLUMNS)


# -------------------------------------------------------------- cleaning views


def coerce_dates(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "daily_bars").select("trade_date").distinct()
    return coerce(raw, "trade_date").select("trade_date", "parsed_date", "layout")


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    return drop_rows(clean_bars(spark, root), BAR_MEASURES)


def first_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    w = Window.partitionBy("symbol").orderBy("bar_date")
    return (
        clean_bars(spark, root)
        .withColumn("rn", F.row_number().over(w))
        .filter(F.col("rn") <= n)
        .select("symbol", "bar_date", "rn", "open", "high", "low", "close", "volume")
    )


def restatement_report(spark: SparkSession, root: str) -> DataFrame:
    """Historical values that a later vendor load changed, and from when features must be rebuilt."""
    return restatements(read_table(spark, root, "daily_bars"))


# ------------------------------------------------------------------ profiling


def missing_values(spark: SparkSession, root: str) -> DataFrame:
    return prof.missing_values(read_stored(spark, root, "daily_bars"))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return prof.duplicate_rows(read_stored(spark, root, "daily_bars"))


def summary_stats(spark: SparkSession, root: str) -> DataFrame:
    return prof.summary_stats(clean_bars(spark, root), KEY, BAR_MEASURES)


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    return prof.describe(clean_bars(spark, root, fill="linear"), KEY, BAR_MEASURES)


def iqr_outliers(spark: SparkSession, root: str) -> DataFrame:
    return prof.iqr_outliers(read_table(spark, root, "daily_bars"), KEY, BAR_MEASURES, exact=True)


def iqr_outliers_approx(spark: SparkSession, root: str) -> DataFrame:
    return prof.iqr_outliers(read_table(spark, root, "daily_bars"), KEY, BAR_MEASURES, exact=False)


def outlier_rows(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, "daily_bars")
    fences = prof.iqr_outliers(raw, KEY, BAR_MEASURES, exact=True)
    return prof.outlier_rows(raw.distinct(), fences, KEY, ["symbol", "trade_date", "loaded_at"], BAR_MEASURES)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return prof.correlation_matrix(clean_bars(spark, root), KEY, BAR_MEASURES)


def histogram(spark: SparkSession, root: str) -> DataFrame:
    return prof.histogram(clean_bars(spark, root), KEY, BAR_MEASURES)


def density_estimate(spark: SparkSession, root: str) -> DataFrame:
    return prof.density(clean_bars(spark, root), KEY, BAR_MEASURES)


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    return prof.box_stats(read_table(spark, root, "daily_bars"), KEY, BAR_MEASURES)


# ------------------------------------------------------------------ indicators


def bar_returns(spark: SparkSession, root: str) -> DataFrame:
    return ind.with_returns(clean_bars(spark, root), KEY, TS).select("symbol", "bar_date", "close", "returns", "log_returns")


def sma(spark: SparkSession, root: str) -> DataFrame:
    return ind.with_sma(clean_bars(spark, root), KEY, TS).select("symbol", "bar_date", "close", "sma_5", "sma_20")


def ema(spark: SparkSession, root: str) -> DataFrame:
    return ind.with_ema(clean_bars(spark, root), KEY, TS).select("symbol", "bar_date", "close", "ema_5", "ema_20")


def rsi(spark: SparkSession, root: str) -> DataFrame:
    return ind.with_rsi(clean_bars(spark, root), KEY, TS).select("symbol", "bar_date", "close", "rsi")


def bollinger_bands(spark: SparkSession, root: str) -> DataFrame:
    return ind.with_bollinger(clean_bars(spark, root), KEY, TS).select("symbol", "bar_date", "close", "bb_middle", "bb_upper", "bb_lower")


def stochastic_oscillator(spark: SparkSession, root: str) -> DataFrame:
    return ind.with_stochastic(clean_bars(spark, root), KEY, TS).select("symbol", "bar_date", "close", "k_line", "d_line")


def volume_features(spark: SparkSession, root: str) -> DataFrame:
    return ind.with_volume_features(clean_bars(spark, root), KEY, TS).select(
        "symbol", "bar_date", "volume", "volume_sma_5", "volume_sma_20", "volume_ratio"
    )


def macd(spark: SparkSession, root: str) -> DataFrame:
    return ind.with_macd(clean_bars(spark, root), KEY, TS).select("symbol", "bar_date", "close", "ema_12", "macd", "macd_signal")


def volatility(spark: SparkSession, root: str) -> DataFrame:
    out = ind.with_volatility(ind.with_returns(clean_bars(spark, root), KEY, TS), KEY, TS)
    return out.select("symbol", "bar_date", "daily_volatility")


def atr(spark: SparkSession, root: str) -> DataFrame:
    return ind.with_atr(clean_bars(spark, root), KEY, TS).select("symbol", "bar_date", "true_range", "atr")


def price_range(spark: SparkSession, root: str, base: str = "close") -> DataFrame:
    return ind.with_price_range(clean_bars(spark, root), base).select("symbol", "bar_date", "price_range", "price_range_pct")


def signal_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What following the EMA and RSI signals would have earned, against simply holding."""
    return backtest_signals(clean_bars(spark, root))


def adj_close_audit(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars whose adjusted close is not explained by the symbol's dividends and splits."""
    actions = nan_as_null(spark.read.schema(ACTIONS).parquet(table_path(root, "corporate_actions")))
    return misadjusted_closes(read_table(spark, root, "daily_bars"), actions)


def related_symbols(spark: SparkSession, root: str) -> DataFrame:
    """The ten symbols whose daily returns move most closely with each symbol's."""
    return related_series(bar_returns(spark, root))

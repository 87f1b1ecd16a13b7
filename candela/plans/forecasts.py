"""Logged forecasts: pairing with actual closes, metrics, reports and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import evaluation as ev
from candela.operators.backtest import backtest_forecasts
from candela.plans.common import clean_bars
from candela.sources.sinks import run_folder, write_table
from candela.sources.tables import read_table


def pairs(spark: SparkSession, root: str) -> DataFrame:
    return ev.align_predictions(read_table(spark, root, "forecast_log"), clean_bars(spark, root))


def align_predictions(spark: SparkSession, root: str) -> DataFrame:
    return pairs(spark, root)


def error_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ev.error_metrics(pairs(spark, root))


def r_squared(spark: SparkSession, root: str) -> DataFrame:
    return ev.r_squared(pairs(spark, root))


def directional_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return ev.directional_accuracy(pairs(spark, root))


def residual_stats(spark: SparkSession, root: str) -> DataFrame:
    return ev.residual_stats(pairs(spark, root))


def prediction_band(spark: SparkSession, root: str, k: float = 2.0) -> DataFrame:
    return ev.prediction_band(pairs(spark, root), k)


def grade_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ev.with_grades(ev.error_metrics(pairs(spark, root))).select(
        *ev.SERIES, "mae_grade", "rmse_grade", "mape_grade"
    )


def store_report(report: DataFrame, path: str) -> None:
    """Stamp the report with its run time and write it partitioned by run_id.

    Dynamic partition overwrite replaces the partitions of the runs present,
    so rerunning a run's report replaces its rows instead of adding to them.
    """
    stamped = report.withColumn("report_time", F.current_timestamp())
    write_table(stamped, path, partition_by=["run_id"])


def forecast_evaluation_report(spark: SparkSession, root: str) -> DataFrame:
    path = run_folder(spark, "forecast_reports") + "/reports"
    store_report(ev.evaluation_report(pairs(spark, root)), path)
    return spark.read.parquet(path).select(*ev.REPORT_COLUMNS)


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return ev.model_leaderboard(pairs(spark, root))


def forecast_horizon_report(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of each model run by horizon, its skill against an unchanged price, and how often its interval holds."""
    return ev.horizon_report(pairs(spark, root), clean_bars(spark, root))


def forecast_error_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of each model run with 95% intervals that allow for errors shared within a week."""
    return ev.error_intervals(pairs(spark, root))


def forecast_portfolio_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What following each model run's most promising forecasts across all symbols would have earned."""
    return backtest_forecasts(pairs(spark, root), clean_bars(spark, root))

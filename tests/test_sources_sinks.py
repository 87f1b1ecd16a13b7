"""Vendor files, model tables and stored reports survive a round trip."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from candela.operators import evaluation as ev
from candela.operators.cleaning import dropped_line_counts, localize_bars
from candela.plans.common import clean_bars
from candela.plans.daily import run_daily_cleaning, run_folder_cleaning
from candela.plans.forecasts import pairs, store_report
from candela.operators.modeling import LINEAR_FEATURES
from candela.plans.models import run_linear_fit
from candela.sources.served_models import load_models, select_model
from candela.sources.tables import read_stored
from candela.sources.sinks import write_table
from candela.sources.vendor import read_daily_csv
from compare import assert_same


def test_vendor_csv_round_trip(spark, sf0001):
    bars = clean_bars(spark, sf0001)
    vendor = bars.select(
        F.col("symbol").alias("Symbol"), F.col("bar_date").cast("string").alias("Date"), F.col("open").alias("Open"),
        F.col("high").alias("High"), F.col("low").alias("Low"), F.col("close").alias("Close"),
        F.col("adj_close").alias("Adj Close"), F.col("volume").alias("Volume"), F.lit(0.0).alias("Dividends"),
    )
    path = os.path.join(tempfile.mkdtemp(prefix="vendor-"), "csv")
    vendor.write.option("header", True).csv(path)
    paths = run_daily_cleaning(spark, read_daily_csv(spark, path), os.path.join(os.path.dirname(path), "clean"))
    assert_same(spark.read.parquet(paths["bars"]).toPandas(), bars.toPandas())


def test_vendor_csv_columns_are_found_by_name(spark):
    # Made-up prices; the columns are not in the usual order and the file names no symbol.
    folder = tempfile.mkdtemp(prefix="vendor-")
    with open(f"{folder}/a.csv", "w") as f:
        f.write("Close,Date,Open,High,Low,Volume,Adj Close\n4.5,2026-03-02,1.5,5,1,1200.0,4.25\nnull,2026-03-03,x,5,1,,4\n")
    first, second = read_daily_csv(spark, folder, symbol="AAA").orderBy("trade_date").collect()
    assert (first.symbol, first.open, first.close, first.adj_close, first.volume) == ("AAA", 1.5, 4.5, 4.25, 1200)
    assert (second.open, second.close, second.volume, second.source_file) == (None, None, None, "a.csv")
    assert first.loaded_at is not None
    with pytest.raises(ValueError, match="symbol"):
        read_daily_csv(spark, folder)
    with open(f"{folder}/b.csv", "w") as f:
        f.write("Open,Date,Close,High,Low,Volume,Adj Close\n1.5,2026-03-04,4.5,5,1,1200,4.25\n")
    with pytest.raises(Exception, match="header"):
        read_daily_csv(spark, folder, symbol="AAA").collect()


def test_dropped_lines_are_counted_by_reason(spark):
    # Made-up lines: two loads of one bar, the later one twice, and dates that are none.
    lines = [("A", "2026-03-02", 1), ("A", " 2026-03-02", 2), ("A", "2026-03-02", 2), ("A", "2026-03-03", 1), ("B", "2026-03-03", None),
             ("A", None, 1), ("A", "Date", 1), ("B", "Date", 2), ("A", "03/02/2026", 1), ("A", "2026-02-30", 1)]
    raw = spark.createDataFrame(lines, "symbol string, trade_date string, at long").withColumn("loaded_at", F.timestamp_seconds("at"))
    assert {r.reason: r.n_lines for r in dropped_line_counts(raw).collect()} == {
        "superseded_load": 1, "repeated_line": 1, "missing_date": 1, "header_text": 2, "other_layout": 1, "not_a_date": 1
    }


def test_fitted_models_can_be_served(spark):
    # Made-up bars: the close is a mix of two features, and volume is always missing.
    rows = [("AAA", dt.date(2026, 1, 1) + dt.timedelta(days=i), float(i % 7), float(i % 5), None, 2.0 * (i % 7) - (i % 5) + 3, "test" if i % 5 == 4 else "train") for i in range(60)]
    data = spark.createDataFrame(rows, "symbol string, bar_date date, open double, high double, volume double, close double, split string")
    for f in LINEAR_FEATURES:
        if f not in data.columns:
            data = data.withColumn(f, F.lit(None).cast("double"))
    path = os.path.join(tempfile.mkdtemp(prefix="models-"), "m")
    report = run_linear_fit(spark, data, path, "mix").collect()
    assert [r.features for r in report] == [["open", "high"]] and report[0].test_rmse < 1e-8
    model = select_model(load_models(spark, path), "mix_AAA", LINEAR_FEATURES, dialect="offline")
    worst = data.select(F.max(F.abs(model.prediction() - F.col("close")))).first()[0]
    assert worst < 1e-8


def test_stored_schema_is_reported(spark):
    folder = tempfile.mkdtemp(prefix="stored-")
    spark.createDataFrame([(1, "x")], "tick_id long, extra string").write.parquet(f"{folder}/ticks.parquet")
    assert read_stored(spark, folder, "ticks").columns == ["tick_id", "extra"]


def test_report_rerun_replaces_its_partition(spark, sf0001):
    report = ev.evaluation_report(pairs(spark, sf0001))
    path = os.path.join(tempfile.mkdtemp(prefix="reports-"), "r")
    store_report(report, path)
    store_report(report, path)
    stored = spark.read.parquet(path)
    assert stored.count() == report.count()
    assert stored.filter(F.col("report_time").isNull()).count() == 0


def test_aware_times_are_left_alone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 9, 13, 30),)], "bar_time timestamp")
    r = localize_bars(df).collect()[0]
    assert r.bar_ts == dt.datetime(2026, 3, 9, 13, 30) and r.session_date == dt.date(2026, 3, 9)


def test_partition_overwrite_keeps_other_partitions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="parts-"), "t")
    a = spark.createDataFrame([(1, "x"), (2, "y")], "v int, p string")
    write_table(a, path, partition_by=["p"])
    write_table(spark.createDataFrame([(3, "y")], "v int, p string"), path, partition_by=["p"])
    got = sorted((r.v, r.p) for r in spark.read.parquet(path).collect())
    assert got == [(1, "x"), (3, "y")]


def test_daily_folder_finds_columns_by_each_files_header(spark, tmp_path):
    # Made-up vendor files: one in the usual order, one reversed with an extra column, one without volume.
    files = {
        "AA": "Date,Open,High,Low,Close,Adj Close,Volume\n2026-01-02,1,4,0.5,2,2.5,100\nDate,,,,,,\n",
        "BB": " VOLUME ,ADJ CLOSE,NOTE,CLOSE,LOW,HIGH,OPEN,DATE\n100,2.5,\"x, y\",2,0.5,4,1,2026-01-02\n,,,,,,3,2026-01-03\n",
        "CC": "Date,Open,High,Low,Close,Adj Close\n2026-01-02,1,4,0.5,2,2.5\n",
    }
    for symbol, text in files.items():
        folder = tmp_path / "in" / f"symbol={symbol}" / "loaded_at=2026-01-05T10:00:00Z" / "source_file=f.csv"
        folder.mkdir(parents=True)
        (folder / "part.csv").write_text(text)
    paths = run_folder_cleaning(spark, f"file://{tmp_path}/in", f"file://{tmp_path}/out")
    bars = sorted((r.symbol, r.bar_date.day, *r[2:]) for r in spark.read.parquet(paths["bars"]).collect())
    first = (1.0, 4.0, 0.5, 2.0, 2.5, 100.0)
    assert bars == [("AA", 2, *first), ("BB", 2, *first), ("BB", 3, 3.0, *first[1:])]
    assert [(r.file.split("/")[-4], r.missing) for r in spark.read.parquet(paths["rejected_files"]).collect()] == [("symbol=CC", ["volume"])]
    assert [tuple(r) for r in spark.read.parquet(paths["dropped_lines"]).collect() if r.n_lines] == [("header_text", 1)]

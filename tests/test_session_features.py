"""Live features resumed from session state equal those computed over all polls at once."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from candela.operators.cleaning import accepted_minute_bars
from candela.operators.indicators import live_features
from candela.sources.tables import SCHEMAS
from candela.streaming.minute_feed import LIVE_TABLE_COLUMNS
from candela.streaming.session_features import read_session_features, start_session_features
from compare import assert_same


def _polls(spark, symbol, prices, hour, first=0, day=10):
    """Made-up polls: one bar a minute from 10:00 New York time, None for a halted one."""
    start, fetched = dt.datetime(2026, 3, day, 10, 0), dt.datetime(2026, 3, day, hour)
    rows = [
        (symbol, start + dt.timedelta(minutes=first + i), p, p and p + 0.5, p and p - 0.25, p, 5 + i, 0.0, 0.0, fetched) for i, p in enumerate(prices)
    ]
    return spark.createDataFrame(rows, SCHEMAS["minute_bars"])


def test_state_gives_the_features_of_a_full_build(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / n) for n in ("polls", "features", "checkpoint"))
    rng = random.Random(3)
    prices = [round(100 + rng.gauss(0, 1), 2) for _ in range(60)]

    def batch(*polls):
        for rows in polls:
            rows.coalesce(1).write.mode("append").parquet(source)
        for _ in range(2):  # a restart without new polls changes nothing
            start_session_features(spark, source, out, checkpoint).awaitTermination()
        got = read_session_features(spark, out).select(*LIVE_TABLE_COLUMNS)
        want = live_features(accepted_minute_bars(spark.read.parquet(source))).select(*LIVE_TABLE_COLUMNS)
        assert_same(got.toPandas(), want.toPandas())
        changes = spark.read.parquet(out)
        return changes.filter(F.col("batch") == changes.agg(F.max("batch")).first()[0]).count()

    assert batch(_polls(spark, "AAA", prices[:30], 15), _polls(spark, "BBB", [7.0] * 25, 15)) == 55
    assert batch(_polls(spark, "AAA", prices[:33], 16)) == 3  # a poll of the whole day writes its new bars only
    batch(_polls(spark, "AAA", prices[40:], 17, 40))
    assert batch(_polls(spark, "AAA", prices[33:40], 18, 33)) == 27  # late bars, and all after them
    assert batch(_polls(spark, "AAA", [None, 0.0], 19, 50)) == 10  # a halted and a worthless bar
    batch(_polls(spark, "AAA", [90.0], 18, 50))  # an older fetch that arrives late
    batch(_polls(spark, "AAA", [None], 20), _polls(spark, "BBB", [None] * 25, 20))  # a first bar and a whole session halted
    batch(_polls(spark, "AAA", [95.0], 21), _polls(spark, "BBB", [8.0], 21, 3))


def test_finished_sessions_are_released(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / n) for n in ("polls", "features", "checkpoint"))
    for day, sessions in ((10, 1), (30, 1)):
        _polls(spark, "AAA", [10.0] * 5, 15, day=day).write.mode("append").parquet(source)
        query = start_session_features(spark, source, out, checkpoint)
        query.awaitTermination()
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == sessions
    assert read_session_features(spark, out).count() == 10


def test_no_polls_give_no_features(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / n) for n in ("polls", "features", "checkpoint"))
    spark.createDataFrame([], SCHEMAS["minute_bars"]).write.parquet(source)
    _polls(spark, "AAA", [None], 15).write.mode("append").parquet(source)
    start_session_features(spark, source, out, checkpoint).awaitTermination()
    assert read_session_features(spark, out).isEmpty()

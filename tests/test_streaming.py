"""Streams equal their batch queries across micro-batches, restarts, repeats and late rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from candela.operators.bars import tick_bars
from candela.operators.cleaning import accepted_minute_bars, polled_minute_bars
from candela.operators.indicators import live_features
from candela.sources.tables import SCHEMAS, read_table
from candela.streaming import minute_feed as mf
from candela.streaming import trade_bars as tb
from candela.streaming.minute_feed import LIVE_TABLE_COLUMNS
from candela.streaming.retention import Retention, pinned_feed
from compare import assert_same


def _add_file(df, folder, index):
    """Write ``df`` as one parquet file named by ``index`` directly in ``folder``."""
    staging = tempfile.mkdtemp(prefix="stage-")
    df.coalesce(1).write.mode("overwrite").parquet(staging + "/out")
    part = next(f for f in os.listdir(staging + "/out") if f.endswith(".parquet"))
    os.replace(os.path.join(staging, "out", part), os.path.join(folder, f"part-{index:03d}.parquet"))


def _made_up_ticks(spark):
    # Made-up trades for two symbols over a few minutes, in receipt order:
    # a replay of tick 3 in the last file and one trade received 15 minutes late.
    t0 = dt.datetime(2026, 3, 2, 15, 0, 0)
    rows = []
    tid = 0
    for m in range(12):
        for sym, base in (("AAA", 10.0), ("BBB", 50.0)):
            for k in range(3):
                tid += 1
                ts = t0 + dt.timedelta(minutes=m, seconds=10 * k + 1)
                rows.append((tid, sym, ts, base + m + 0.1 * k, 100 + k, "X", ["@"], ts + dt.timedelta(seconds=1)))
    late = rows[10]
    rows[10] = (late[0], late[1], late[2], late[3], late[4], late[5], late[6], late[2] + dt.timedelta(minutes=15))
    rows.append(rows[2])
    return spark.createDataFrame(rows, SCHEMAS["ticks"])


def test_trade_bar_stream_restart_equals_batch(spark):
    ticks = _made_up_ticks(spark)
    src = tempfile.mkdtemp(prefix="ticks-src-")
    out = tempfile.mkdtemp(prefix="ticks-out-")
    ids = sorted(r.tick_id for r in ticks.select("tick_id").distinct().collect())
    cut1, cut2 = ids[len(ids) // 3], ids[2 * len(ids) // 3]
    _add_file(ticks.filter(F.col("tick_id") <= cut1), src, 0)
    _add_file(ticks.filter((F.col("tick_id") > cut1) & (F.col("tick_id") <= cut2)), src, 1)
    bars_path, ckpt = out + "/bars", out + "/ckpt"
    q = tb.start_trade_bars(spark, src, bars_path, ckpt, max_files=1)
    q.awaitTermination()
    # Restart from the checkpoint after the last file (with the replay) lands.
    _add_file(ticks.filter(F.col("tick_id") > cut2), src, 2)
    q = tb.start_trade_bars(spark, src, bars_path, ckpt, max_files=1)
    q.awaitTermination()
    tb.flush_open_bars(spark, ticks, bars_path, tb.final_watermark(q))
    for _ in range(2):  # a restart adds nothing
        tb.start_late_trades(spark, src, out + "/late", out + "/late-ckpt", max_files=1).awaitTermination()
    assert tb.late_trade_count(spark, out + "/late") == 1
    got = tb.read_trade_bars(spark, bars_path)
    want = tick_bars(tb.accepted_trades(ticks))
    assert_same(got.toPandas(), want.toPandas())
    assert got.count() == 24


def test_minute_feed_restart_equals_batch(spark, sf0001):
    polls = read_table(spark, sf0001, "minute_bars")
    src = tempfile.mkdtemp(prefix="polls-src-")
    out = tempfile.mkdtemp(prefix="polls-out-")
    times = sorted(r.fetched_at for r in polls.select("fetched_at").distinct().collect())
    c1, c2 = times[len(times) // 3], times[2 * len(times) // 3]
    _add_file(polls.filter(F.col("fetched_at") <= c1), src, 0)
    _add_file(polls.filter((F.col("fetched_at") > c1) & (F.col("fetched_at") <= c2)), src, 1)
    ckpt = out + "/ckpt"
    q = mf.start_minute_feed(spark, src, out, ckpt, stages=("features",), max_files=1)
    q.awaitTermination()
    # Restart from the checkpoint when the last polls arrive.
    _add_file(polls.filter(F.col("fetched_at") > c2), src, 2)
    q = mf.start_minute_feed(spark, src, out, ckpt, stages=("features",), max_files=1)
    q.awaitTermination()
    got = mf.read_feed(spark, out, "features").select(*LIVE_TABLE_COLUMNS)
    want = live_features(accepted_minute_bars(polls)).select(*LIVE_TABLE_COLUMNS)
    assert_same(got.toPandas(), want.toPandas())
    # Bars whose latest fetch is halted were quarantined by some batch and kept.
    halted = {(r.symbol, r.bar_ts) for r in polled_minute_bars(polls).filter(F.col("close").isNull()).collect()}
    quarantined = {(r.symbol, r.bar_ts) for r in mf.read_feed(spark, out, "quarantine").collect()}
    assert halted and halted <= quarantined


def _poll(spark, rows):
    return spark.createDataFrame(
        [("AAA", dt.datetime(2026, 3, day, 10, 0), c, c, c, c, 5, 0.0, 0.0, dt.datetime(2026, 3, 9, hour)) for day, c, hour in rows],
        SCHEMAS["minute_bars"],
    )


def test_latest_fetch_wins_in_any_order(spark):
    # Made-up polls of one bar on each of two dates.
    out = tempfile.mkdtemp(prefix="polls-order-")

    def batch(number, rows):
        mf.process_polls(spark, _poll(spark, rows), out, None, "", ("features",), number)
        return [
            sorted((r.session_date.day, r.close) for r in mf.read_feed(spark, out, name).collect()) for name in ("bars", "features")
        ]

    assert batch(0, [(3, 10.0, 1), (4, 20.0, 1)]) == [[(3, 10.0), (4, 20.0)]] * 2
    # a later fetch halts the only bar of a date
    assert batch(1, [(3, None, 3)]) == [[(4, 20.0)]] * 2
    # an older fetch that arrives late does not bring it back
    assert batch(2, [(3, 11.0, 2)]) == [[(4, 20.0)]] * 2
    # a retried batch changes nothing
    assert batch(2, [(3, 11.0, 2)]) == [[(4, 20.0)]] * 2
    assert batch(3, [(3, 12.0, 4)]) == [[(3, 12.0), (4, 20.0)]] * 2


def test_trade_bar_sessions_do_not_depend_on_time_zone(spark, sf0001):
    from candela.plans.streams import tick_stream_snapshot

    want = tick_stream_snapshot(spark, sf0001).toPandas()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = tick_stream_snapshot(spark, sf0001).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    columns = [c for c in want.columns if c != "bar_ts"]
    assert_same(got[columns], want[columns])


def test_several_tasks_share_a_large_date(spark):
    # Made-up polls of one date, dealt over parts as those of a large date are.
    out, setting = tempfile.mkdtemp(prefix="polls-large-"), "spark.sql.adaptive.coalescePartitions.enabled"
    start = dt.datetime(2026, 3, 3, 10, 0)
    rows = [("AAA", start + dt.timedelta(minutes=i), 1.0, 1.0, 1.0, 1.0, 5, 0.0, 0.0, dt.datetime(2026, 3, 3, 17)) for i in range(200)]
    try:
        spark.conf.set(setting, "false")
        assert mf.process_polls(spark, spark.createDataFrame(rows, SCHEMAS["minute_bars"]), out, None, "", ())
    finally:
        spark.conf.unset(setting)
    folder = out + "/bars/session_date=2026-03-03/batch=0"
    assert len([f for f in os.listdir(folder) if f.endswith(".parquet")]) > 1
    assert mf.read_feed(spark, out, "bars").count() == 200


def test_clean_up_goes_unnoticed_by_readers(spark):
    # Made-up polls: three versions of the first date, one of the second.
    out = tempfile.mkdtemp(prefix="polls-clean-")
    retention = Retention(spark, out)

    def ingest(number, rows):
        assert mf.process_polls(spark, _poll(spark, rows), out, None, "", (), number)
        retention.own.add(number)

    def closes(rows):
        return sorted((r.session_date.day, r.close) for r in rows.collect())

    ingest(0, [(3, 10.0, 1), (4, 20.0, 1)])
    with pinned_feed(spark, out) as read:
        early = read("bars")  # reads its files only when collected
        ingest(1, [(3, 11.0, 2)])
        ingest(2, [(3, 12.0, 3)])
        assert retention.clean() == {}
        assert closes(early) == [(3, 10.0), (4, 20.0)]
    assert Retention(spark, out).clean() == {}  # versions of another process
    assert retention.clean() == {dt.date(2026, 3, 3): 2}
    assert retention.clean() == {}
    assert closes(mf.read_feed(spark, out, "bars")) == [(3, 12.0), (4, 20.0)]
    assert len(os.listdir(out + "/bars/session_date=2026-03-03")) == 1
    ingest(3, [(3, 9.0, 2), (4, 21.0, 4)])  # an older fetch that arrives late, and a newer one
    assert closes(mf.read_feed(spark, out, "bars")) == [(3, 12.0), (4, 21.0)]

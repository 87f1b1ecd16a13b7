"""Alerts on changes of the EMA and RSI signals, kept right as bars arrive late or revised.

Spark keeps each open session's latest fetches as keyed state.  A batch touches
only the sessions that it has polls for: their signals are derived from the
state before and after, and the difference is published, as new alerts and as
withdrawals of those that no longer hold.  A session's state is released
when no more polls for its date are awaited.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from candela.runtime import ship_package
from candela.sources.sinks import write_table
from candela.sources.tables import read_stream
from candela.streaming.session_state import awaited_polls, keep_session, session_over

ALERT = "indicator string, previous_signal string, new_signal string, close double"
CHANGES = f"symbol string, bar_ts timestamp, session_date date, {ALERT}, withdrawn boolean"
#: Microseconds of each bar and of its latest fetch, with the close of that fetch, NaN when halted.
SESSION = "bars array<long>, fetched array<long>, closes array<double>"
ALERT_COLUMNS = ("symbol", "bar_ts", "session_date", "indicator", "previous_signal", "new_signal", "close")

#: Values closer than this are equal.
CLOSE = 1e-9


def _ema(closes: np.ndarray, span: int) -> np.ndarray:
    weight, out = 2.0 / (span + 1), closes.copy()
    for i in range(1, len(out)):
        out[i] = weight * closes[i] + (1 - weight) * out[i - 1]
    return out


def session_signals(closes: np.ndarray) -> dict[str, tuple[int, list[str]]]:
    """Per indicator the number of warm-up bars and the signal of every bar after them.

    An RSI without any change in its window counts as 0, like in the live features.
    """
    signals = {"ema": (19, []), "rsi": (13, [])}
    if len(closes) > 19:
        above = _ema(closes, 5)[19:] - _ema(closes, 20)[19:] > CLOSE
        signals["ema"] = (19, np.where(above, "Buy", "Sell").tolist())
    if len(closes) > 13:
        change = np.diff(closes, prepend=closes[0])
        gain, loss = (np.lib.stride_tricks.sliding_window_view(np.maximum(c, 0), 14).mean(axis=1) for c in (change, -change))
        both = gain + loss
        rsi = 100 * np.divide(gain, both, out=np.zeros_like(both), where=both != 0)
        signals["rsi"] = (13, np.where(30 - rsi > CLOSE, "Buy", np.where(rsi - 70 > CLOSE, "Sell", "Hold")).tolist())
    return signals


def session_alerts(fetches: dict[int, tuple[int, float]]) -> dict[tuple[int, str], tuple[str, str, float]]:
    """The alerts of a session by bar and indicator: the signal before, the new one and the close."""
    bars = sorted(bar for bar, (_, close) in fetches.items() if not np.isnan(close))
    closes = np.array([fetches[bar][1] for bar in bars])
    return {
        (bars[warm_up + i], indicator): (labels[i - 1], labels[i], float(closes[warm_up + i]))
        for indicator, (warm_up, labels) in session_signals(closes).items()
        for i in range(1, len(labels)) if labels[i] != labels[i - 1]
    }


def update_session(key: tuple[str, dt.date], polls: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merge a session's new polls into its state and give the alerts that this adds, changes or withdraws."""
    if session_over(key[1], state):
        return
    stored = state.get if state.exists else ([], [], [])
    fetches = {bar: (fetched, close) for bar, fetched, close in zip(*stored)}
    before = session_alerts(fetches)
    for rows in polls:
        for bar, fetched, close in zip(rows["bar"], rows["fetched"], rows["close"]):
            if bar not in fetches or fetched >= fetches[bar][0]:
                fetches[bar] = (fetched, close)
    now = session_alerts(fetches)
    keep_session(key[1], state, ([*fetches], [int(f) for f, _ in fetches.values()], [float(c) for _, c in fetches.values()]))
    changed = [(at, alert, False) for at, alert in now.items() if before.get(at) != alert]
    changed += [(at, alert, True) for at, alert in before.items() if at not in now]
    if changed:
        yield pd.DataFrame(
            [(key[0], pd.Timestamp(bar, unit="us", tz="UTC"), key[1], name, *alert, gone) for (bar, name), alert, gone in changed],
            columns=[*ALERT_COLUMNS, "withdrawn"],
        )


def alert_changes(polls: DataFrame, awaited: str = "7 days") -> DataFrame:
    """The stream of published and withdrawn alerts from a stream of polled minute bars.

    Polls of a session are awaited until the newest fetch is ``awaited`` past
    the session's date (UTC); what comes later for it is ignored.
    """
    ship_package(polls.sparkSession)
    rows = awaited_polls(polls, awaited).select("symbol", "session_date", "fetched_at", "bar", "fetched", "close")
    return rows.groupBy("symbol", "session_date").applyInPandasWithState(
        update_session, CHANGES, SESSION, "update", GroupStateTimeout.EventTimeTimeout
    )


def start_signal_alerts(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "60 seconds",
    max_files: int | None = None,
) -> StreamingQuery:
    """Publish alert changes from the poll files at ``source``; ``read_alerts`` gives those that hold.

    Every batch writes its own partition, which a retry replaces, so no alert is lost or repeated.
    """

    def batch(changes: DataFrame, batch_id: int) -> None:
        write_table(changes.withColumn("batch", F.lit(batch_id).cast("long")), out_path, partition_by=["batch"])

    changes = alert_changes(read_stream(spark, source, "minute_bars", max_files))
    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alerts that hold: the newest change of each, unless it withdrew the alert."""
    rest = ("session_date", "previous_signal", "new_signal", "close", "withdrawn")
    changes = spark.read.schema(f"{CHANGES}, batch long").parquet(path)
    latest = changes.groupBy("symbol", "bar_ts", "indicator").agg(F.max_by(F.struct(*rest), "batch").alias("a"))
    return latest.select("symbol", "bar_ts", "indicator", "a.*").filter(~F.col("withdrawn")).select(*ALERT_COLUMNS)

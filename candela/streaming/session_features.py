"""Live features of open sessions, resumed from keyed state as polled bars arrive.

Spark keeps each session's latest fetches with the averages reached at every
bar.  A new bar continues from the one before it, a late, revised or halted bar
replays its session from there on, and a repeated poll changes nothing.  Only
the rows that change are written, so the work of a batch follows what it brings
and not the length of the day.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from candela.operators.indicators import LIVE_FEATURES
from candela.runtime import ship_package
from candela.sources.sinks import write_version
from candela.sources.tables import read_stream
from candela.streaming.session_state import awaited_polls, keep_session, session_over

SPANS = {"ema_5": 5, "ema_20": 20}
BAR = ("open", "high", "low", "close", "volume")
VALUES = (*BAR, *SPANS)
SESSION = "bar array<long>, fetched array<long>, " + ", ".join(f"{c} array<double>" for c in VALUES)
ROWS = "symbol string, bar_ts timestamp, session_date date, " + ", ".join(f"{c} double" for c in (*BAR, *LIVE_FEATURES))
#: Earlier bars that the longest window of a bar reaches back to.
REACH = 19


def merge_polls(session: pd.DataFrame, polls: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame, np.ndarray]:
    """The latest fetch of every bar in time order, what was stored for it before, and whether its values changed."""
    merged = pd.concat([session, polls]) if len(session) else polls
    merged = merged.sort_values(["bar", "fetched"]).drop_duplicates("bar", keep="last").reset_index(drop=True)
    before = session.set_index("bar").reindex(merged["bar"]).reset_index()
    old, new = before[[*BAR]].to_numpy(float), merged[[*BAR]].to_numpy(float)
    same = ((old == new) | (np.isnan(old) & np.isnan(new))).all(axis=1)
    return merged, before, ~same | before["fetched"].isna().to_numpy()


def resume_averages(closes: np.ndarray, stored: np.ndarray, start: int) -> np.ndarray:
    """Exponential averages of every bar, those before ``start`` as stored; halted bars keep the last ones."""
    averages = stored.copy()
    for column, span in enumerate(SPANS.values()):
        weight, reached = 2.0 / (span + 1), []
        last = float(stored[start - 1, column]) if start else math.nan
        for close in closes[start:].tolist():
            if not math.isnan(close):
                last = close if math.isnan(last) else weight * close + (1 - weight) * last
            reached.append(last)
        averages[start:, column] = reached
    return averages


def _full_mean(values: np.ndarray, n: int) -> np.ndarray:
    means = np.zeros(len(values))
    if len(values) >= n:
        means[n - 1:] = np.lib.stride_tricks.sliding_window_view(values, n).mean(axis=1)
    return means


def features_from(session: pd.DataFrame, start: int) -> pd.DataFrame:
    """Live features of the accepted bars at or after position ``start``, 0 where they have no value."""
    accepted = np.flatnonzero(session["close"].notna())
    first = int(np.searchsorted(accepted, start))
    begin = max(first - REACH, 0)
    rows = session.iloc[accepted[begin:]].reset_index(drop=True)
    close, previous = rows["close"].to_numpy(), rows["close"].shift().to_numpy()
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.where(previous != 0, close / previous, np.nan)
        spread = (rows["high"] - rows["low"]).to_numpy()
        change = np.nan_to_num(close - previous)
        gain, loss = _full_mean(np.maximum(change, 0), 14), _full_mean(np.maximum(-change, 0), 14)
        found = {
            "returns": ratio - 1,
            "log_returns": np.log(np.where(ratio > 0, ratio, np.nan)),
            "price_range": spread,
            "price_range_pct": np.where(rows["open"] != 0, spread / rows["open"], np.nan),
            "sma_5": _full_mean(close, 5),
            "sma_20": _full_mean(close, 20),
            "rsi": 100 * np.where(gain + loss != 0, gain / (gain + loss), np.nan),
        }
    return rows.assign(**{name: np.where(np.isnan(v), 0.0, v) for name, v in found.items()}).iloc[first - begin:]


def update_session(key: tuple[str, dt.date], polls: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merge a session's polls into its state and give the feature rows that this adds, changes or removes."""
    symbol, date = key
    if session_over(date, state):
        return
    columns = ["bar", "fetched", *VALUES]
    stored = state.get if state.exists else [[] for _ in columns]
    session = pd.DataFrame({c: np.array(v, "int64" if c in columns[:2] else "float64") for c, v in zip(columns, stored)})
    session, before, changed = merge_polls(session, pd.concat([*polls])[["bar", "fetched", *BAR]])
    start = int(changed.argmax()) if changed.any() else len(session)
    session[[*SPANS]] = resume_averages(session["close"].to_numpy(), before[[*SPANS]].to_numpy(float), start)
    keep_session(date, state, tuple(session[c].tolist() for c in columns))
    rows = features_from(session, start).assign(removed=False)
    gone = session[session["close"].isna() & before["close"].notna()][["bar"]].assign(removed=True)
    for part in (rows, gone):
        if len(part):
            part = part.assign(symbol=symbol, session_date=date, bar_ts=pd.to_datetime(part["bar"], unit="us", utc=True))
            yield part.reindex(columns=["symbol", "bar_ts", "session_date", *BAR, *LIVE_FEATURES, "removed"])


def feature_changes(polls: DataFrame, awaited: str = "7 days") -> DataFrame:
    """The stream of feature rows that a stream of polled minute bars adds, changes or removes.

    Polls of a session are awaited until the newest fetch is ``awaited`` past
    the session's date (UTC); what comes later for it is ignored.
    """
    ship_package(polls.sparkSession)
    return awaited_polls(polls, awaited).groupBy("symbol", "session_date").applyInPandasWithState(
        update_session, f"{ROWS}, removed boolean", SESSION, "update", GroupStateTimeout.EventTimeTimeout
    )


def start_session_features(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "60 seconds",
    max_files: int | None = None,
) -> StreamingQuery:
    """Keep the live features of the poll files at ``source`` current; ``read_session_features`` reads them.

    Every batch adds its changes to the dates that it touches; a retry replaces them.
    """

    def batch(changes: DataFrame, batch_id: int) -> None:
        write_version(changes.hint("rebalance", "session_date"), out_path, "session_date", batch_id)

    changes = feature_changes(read_stream(spark, source, "minute_bars", max_files))
    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_session_features(spark: SparkSession, path: str) -> DataFrame:
    """The newest row of every bar, unless its bar was halted since.  A filter on ``session_date`` reads only these dates."""
    changes = spark.read.schema(f"{ROWS}, removed boolean, batch long").parquet(path)
    keys = ("session_date", "symbol", "bar_ts")
    rest = F.struct(*[c for c in changes.columns if c not in (*keys, "batch")])
    return changes.groupBy(*keys).agg(F.max_by(rest, "batch").alias("row")).select(*keys, "row.*").filter(~F.col("removed")).drop("removed")

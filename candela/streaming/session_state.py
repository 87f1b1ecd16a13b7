"""What streams share that keep one state per trading session and symbol.

A state lives until no more polls are awaited for its session's date (UTC).
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from candela.operators.cleaning import PRICE_COLUMNS, halted
from candela.plans.intraday import polled_rows


def awaited_polls(polls: DataFrame, awaited: str) -> DataFrame:
    """Polled minute bars whose sessions end ``awaited`` after their date.

    ``bar`` and ``fetched`` are microseconds; a halted poll has no price but NaN.
    """
    rows = polled_rows(polls).withWatermark("fetched_at", awaited)
    no_price = halted(rows)
    prices = [F.when(no_price, F.lit(float("nan"))).otherwise(F.col(c)).alias(c) for c in PRICE_COLUMNS]
    return rows.select(
        "symbol", "session_date", "fetched_at", F.unix_micros("bar_ts").alias("bar"), F.unix_micros("fetched_at").alias("fetched"), *prices, "volume"
    )


def _end(date: dt.date) -> int:
    return int(pd.Timestamp(date + dt.timedelta(days=1)).timestamp() * 1000)


def session_over(date: dt.date, state: GroupState) -> bool:
    """Whether no polls of the session count any more; its state is then released."""
    if state.hasTimedOut:
        state.remove()
        return True
    return not state.exists and state.getCurrentWatermarkMs() >= _end(date)


def keep_session(date: dt.date, state: GroupState, value: tuple) -> None:
    """Store the session's state until its polls are no longer awaited."""
    state.update(value)
    state.setTimeoutTimestamp(max(_end(date), state.getCurrentWatermarkMs() + 1))

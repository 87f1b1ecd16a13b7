"""Exponential moving averages as native window expressions.

The recursive average ``e_1 = x_1``, ``e_t = a*x_t + (1-a)*e_{t-1}`` has no
fixed window frame, but it is an affine recurrence and so a prefix scan.
With ``d = 1 - a`` and the non-null values of a series numbered
``j = 1, 2, ...``, cut the series into blocks of ``L`` values.  Inside a
block, with ``p`` the position in the block and ``c`` the average at the end
of the previous block (``x_1`` for the first block)::

    e = d^p * (c + a * sum(x_q * d^(-q), q <= p))

The sum is a running window sum within the block.  ``L`` is chosen so that
``d^(-L)`` stays far from overflow while ``d^L`` is below 1e-20; then the
carry into a block equals the block-local part of the previous block's end
value to double precision, and every carry is a look-up of one earlier row.
So the whole average is three window passes over the series, linear in its
rows, with no Python and no joins.  The scan runs on ``x - x_1`` (seeded at
0) and adds ``x_1`` back, which keeps the sums small and makes constant
input come out exactly constant.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest |ln d^L| allowed inside a block: d^(-L) <= e^500 leaves room for
# inputs up to about 1e80 before a running sum could overflow a double.
_MAX_LOG_GROWTH = 500.0
# Smallest |ln d^L| across a block: d^L <= e^-46 (about 1e-20) makes the
# carry from two blocks back invisible in double precision.
_MIN_LOG_DECAY = 46.0


def _decay(span: float) -> float:
    return 1.0 - 2.0 / (span + 1.0)


def block_length(spans: Sequence[float]) -> int | None:
    """A common block length for these spans, or None if no one length fits."""
    logs = [-math.log(_decay(s)) for s in spans]
    length = int(_MAX_LOG_GROWTH / max(logs))
    if length * min(logs) < _MIN_LOG_DECAY:
        return None
    return max(length, 1)


def _group_spans(spans: Sequence[float]) -> list[list[float]]:
    """Split spans into groups that can share one block length."""
    groups: list[list[float]] = []
    for s in sorted(set(spans)):
        if groups and block_length(groups[-1] + [s]) is not None:
            groups[-1].append(s)
        else:
            groups.append([s])
    return groups


def with_recursive_ema(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    outputs: Mapping[str, tuple[str, float]],
) -> DataFrame:
    """Add recursive EMA columns: ``outputs`` maps a new column to ``(source, span)``.

    Per series (``keys``) in ``ts`` order, the average starts at the first
    non-null source value and rows before it are NULL.  Span 1 returns the
    source.  All outputs must read sources that already exist in ``df``.
    """
    by_source: dict[str, dict[str, tuple[str, float]]] = {}
    for out, (src, span) in outputs.items():
        if span < 1:
            raise ValueError(f"EMA span must be at least 1, got {span}")
        by_source.setdefault(src, {})[out] = (src, float(span))
    upto = Window.partitionBy(*keys).orderBy(ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for i, (src, outs) in enumerate(by_source.items()):
        j, x1 = f"__ema_j{i}", f"__ema_x1_{i}"
        df = df.withColumns({j: F.count(src).over(upto), x1: F.first(src, ignorenulls=True).over(upto)})
        df = ema_stage(df, keys, ts, j, x1, outs).drop(j, x1)
    return df


def windowed_ema(x: str | Column, w, n: int) -> Column:
    """Finite-window EMA over the non-null values among the last ``n`` rows.

    With the ``m`` values oldest first, ``a = 2/(m+1)`` and weights
    ``(1-a)^(j-1)``, so the oldest row weighs most.  NULL when ``m`` is 0.
    """
    x = F.col(x) if isinstance(x, str) else x
    vals = F.collect_list(x).over(w.rowsBetween(-(n - 1), Window.currentRow))
    m = F.size(vals)
    d = (m - 1) / (m + 1)
    num = F.aggregate(
        F.transform(vals, lambda v, i: v * F.pow(d, i)), F.lit(0.0), lambda acc, v: acc + v
    )
    den = F.aggregate(
        F.transform(vals, lambda v, i: F.pow(d, i)), F.lit(0.0), lambda acc, v: acc + v
    )
    return F.when(m > 0, num / den)


def ema_stage(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    j: str,
    first: str | Column,
    outputs: Mapping[str, tuple[str, float]],
) -> DataFrame:
    """Recursive EMAs of sources that share one non-null pattern.

    ``j`` is the running count of non-null source values and ``first`` the
    first value (the seed); both are computed by the caller, typically in a
    window pass it already makes.  All spans share one block length when
    they can, so the stage costs one window partitioned by block and one
    carry look-up pass.
    """
    first = F.col(first) if isinstance(first, str) else first
    spans = sorted({s for _, s in outputs.values() if s != 1})
    w = Window.partitionBy(*keys).orderBy(ts)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    tmp: list[str] = []
    for g, group in enumerate(_group_spans(spans)):
        length = block_length(group)
        blk, pos = f"__es_b{g}", f"__es_p{g}"
        df = df.withColumns(
            {
                blk: F.floor((F.col(j) - 1) / length),
                pos: F.col(j) - F.floor((F.col(j) - 1) / length) * length,
            }
        )
        tmp += [blk, pos]
        wb = Window.partitionBy(*keys, blk).orderBy(ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        sums = {}
        for out, (src, span) in outputs.items():
            if span in group:
                d = 1.0 - 2.0 / (span + 1.0)
                name = f"__es_s_{out}"
                sums[out] = name
                tmp.append(name)
                x = F.col(src)
                df = df.withColumn(
                    name, F.when(x.isNotNull(), F.sum((x - first) * F.pow(F.lit(d), -F.col(pos))).over(wb))
                )
        ends = {}
        for out, name in sums.items():
            span = outputs[out][1]
            a = 2.0 / (span + 1.0)
            e = f"__es_e_{out}"
            ends[out] = e
            tmp.append(e)
            df = df.withColumn(
                e, F.when(F.col(pos) == length, F.lit(a) * F.pow(F.lit(1.0 - a), F.lit(float(length))) * F.col(name))
            )
        cols = {}
        for out, name in sums.items():
            src, span = outputs[out]
            a = 2.0 / (span + 1.0)
            prev_end = F.last(F.col(ends[out]), ignorenulls=True).over(before)
            carry = F.when(F.col(blk) == 0, F.lit(0.0)).otherwise(prev_end)
            cols[out] = F.when(
                F.col(src).isNotNull(),
                first + F.pow(F.lit(1.0 - a), F.col(pos)) * (carry + F.lit(a) * F.col(name)),
            )
        df = df.withColumns(cols)
    for out, (src, span) in outputs.items():
        if span == 1:
            df = df.withColumn(out, F.col(src))
    return df.drop(*tmp)

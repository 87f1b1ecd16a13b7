"""Exact quantiles of groups of any size.

A quantile sketch first brackets the wanted ranks.  A second pass counts the
values below each bracket and sorts only those inside it, so no task ever
holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.sources.sinks import checkpointed


def exact_quantiles(values: DataFrame, keys: Sequence[str], probabilities: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """``keys``, ``n_lines``, ``n_values`` and ``q``: interpolated quantiles of ``value``, NULLs left out.

    ``q`` is NULL for groups without values.  The sketch's ranks are off by at
    most ``n / accuracy``, and brackets reach three times as far; a group of up
    to ``accuracy`` values is its own bracket.  So about ``6 n / accuracy``
    values of a group are sorted for each quantile, or all of a small group.
    The brackets, one row for each group, go to the values, which stay where they are.
    """
    margin = 3.0 / accuracy
    ends = [min(1.0, max(0.0, p + d)) for p in probabilities for d in (-margin, margin)]
    sketched = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count("value").alias("n_values"), F.min("value").alias("least"),
        F.max("value").alias("most"), F.percentile_approx("value", ends, accuracy).alias("ends"),
    )
    sketched = checkpointed(sketched)
    small = F.col("n_values") <= accuracy
    brackets = F.array(*[
        F.struct(
            F.lit(i).alias("i"), F.lit(p).alias("p"),
            F.when(small, F.col("least")).otherwise(F.col("ends")[2 * i]).alias("low"),
            F.when(small, F.col("most")).otherwise(F.col("ends")[2 * i + 1]).alias("high"),
        )
        for i, p in enumerate(probabilities)
    ])
    bracketed = values.join(F.broadcast(sketched.filter("n_values > 0").select(*keys, "n_values", brackets.alias("brackets"))), keys)
    near = bracketed.select(*keys, "n_values", "value", F.inline("brackets")).filter("value <= high")
    counts = near.groupBy(*keys, "i", "p", "n_values", F.when(F.col("value") >= F.col("low"), F.col("value")).alias("v")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    upto = F.sum("copies").over(Window.partitionBy(*keys, "i").orderBy(F.col("v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0))
    at = F.col("p") * (F.col("n_values") - 1)
    ranked = counts.withColumns({"upto": upto, "at": at})
    found = ranked.groupBy(*keys, "i", "at").agg(
        F.min(F.when(F.col("upto") > F.floor("at"), F.col("v"))).alias("a"), F.min(F.when(F.col("upto") > F.ceil("at"), F.col("v"))).alias("b")
    )
    between = F.col("at") - F.floor("at")
    value = F.when(F.col("a") == F.col("b"), F.col("a")).otherwise((1 - between) * F.col("a") + between * F.col("b"))
    quantiles = found.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("i", value.alias("value")))).alias("q"))
    return sketched.select(*keys, "n_lines", "n_values").join(quantiles.select(*keys, F.col("q.value").alias("q")), keys, "left")

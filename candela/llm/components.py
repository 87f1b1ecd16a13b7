"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.sources.sinks import checkpointed


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest reachable node) for links ``a`` and ``b``.

    Every round each node takes the smallest label among its neighbours and
    then its label's own label, so labels travel ever longer ways.
    """
    both = checkpointed(links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct())
    labels = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("component")))
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        hooked = labels.join(near, "node").select("node", F.col("component").alias("before"), F.least("component", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("next"))
        moved = checkpointed(
            hooked.join(jump, "via", "left").select("node", "before", F.least("via", F.coalesce("next", "via")).alias("component"))
        )
        labels = moved.select("node", "component")
        if moved.filter("component < before").isEmpty():
            return labels

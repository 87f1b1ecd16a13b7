"""Mixing sources to target weights, in whole epochs and one exact cut.

Every source is put in random order by a hash of its documents' keys.  A
source whose target is more than its size is repeated in whole, and the rest
of its target is filled from the front of the order.  Sizes are summed per
hash range first, so the place of the cut is found without sorting a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.sources.sinks import checkpointed

#: Documents in a hash range on average.
RANGE_ROWS = 1000
#: Sources up to which the plan is sent to all executors instead of shuffling the documents.
SENT_SOURCES = 100_000


def word_count(text: str = "text") -> Column:
    """Runs of characters other than space and U+0009 to U+000D; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(docs: DataFrame, weights: tuple[float, ...], source: str = "source") -> DataFrame:
    """Weights dealt in turn to the sources in code point order, null last: columns ``source`` and ``weight``."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    dealt = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    return docs.select(F.col(source).alias("source")).distinct().withColumn("weight", dealt)


def mixing_plan(
    docs: DataFrame, weights: DataFrame, size: Column, share: float = 1.5, most: float = 2.0,
    source: str = "source", key: str = "doc_id", seed: int = 0,
) -> DataFrame:
    """One row per source: its size, target, whole ``epochs``, and where the last epoch is cut.

    All targets together are ``share`` times the size of all documents, dealt
    out by weight.  A target stops at ``most`` times its source's size, and the
    excess goes to the other sources by weight.  Documents placed before
    ``cut_at`` are in the last epoch, the one at ``cut_at`` with ``cut_size`` of
    its size.  Documents of equal key have one place and are taken alike.
    """
    sized = docs.select(F.col(source).alias("of"), size.cast("long").alias("size"), place(key, seed).alias("at"))
    sized = checkpointed(sized)
    totals = sized.groupBy("of").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_rows"))
    weighed = totals.join(weights, F.col("of").eqNullSafe(weights["source"])).drop("source")

    # Sources reach their bound in order of bound by weight.  The level of the
    # others is highest exactly when those below it, and no more, are bounded.
    bound = F.lit(most) * F.col("source_size")
    order = Window.orderBy(bound / F.col("weight"), F.col("of"))
    bounded = F.coalesce(F.sum(bound).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    all_of_it = Window.partitionBy(F.lit(0))
    level = (F.lit(share) * F.sum("source_size").over(all_of_it) - bounded) / open_weight
    targets = weighed.withColumn("level", level).withColumn("level", F.max("level").over(all_of_it))
    targets = targets.withColumn("target", F.least(bound, F.col("level") * F.col("weight")))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    targets = checkpointed(
        targets.withColumn("epochs", epochs)
        .withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
        .withColumn("ranges", F.ceil(F.col("n_rows") / RANGE_ROWS))
        .select(F.col("of").alias("mix_source"), "source_size", "target", "epochs", "rest", "ranges")
    )

    ranged = sized.join(F.broadcast(targets) if targets.count() <= SENT_SOURCES else targets, F.col("of").eqNullSafe(F.col("mix_source")))
    ranged = ranged.select("of", "rest", "size", "at", F.shiftright(F.col("at") * F.col("ranges"), 31).alias("range"))
    sums = ranged.filter("rest > 0").groupBy("of", "rest", "range").agg(F.sum("size").alias("range_size"))
    before = F.sum("range_size").over(Window.partitionBy("of").orderBy("range")) - F.col("range_size")
    cut_range = sums.withColumn("before", before).filter("before <= rest and rest < before + range_size")
    cut_range = cut_range.select(F.col("of").alias("cut_of"), F.col("range").alias("cut_range"), "before")
    inside = ranged.join(F.broadcast(cut_range) if targets.count() <= SENT_SOURCES else cut_range,
                         F.col("of").eqNullSafe(F.col("cut_of")) & (F.col("range") == F.col("cut_range")))
    places = inside.groupBy("cut_of", "rest", "before", "at").agg(F.sum("size").alias("place_size"), F.count(F.lit(1)).alias("copies"))
    reached = F.col("before") + F.sum("place_size").over(Window.partitionBy("cut_of").orderBy("at")) - F.col("place_size")
    cuts = places.withColumn("reached", reached).filter("reached <= rest and rest < reached + place_size").select(
        "cut_of", F.col("at").alias("cut_at"), F.floor((F.col("rest") - F.col("reached")) / F.col("copies")).alias("cut_size")
    )
    plan = targets.join(cuts, F.col("mix_source").eqNullSafe(F.col("cut_of")), "left")
    return plan.select("mix_source", "source_size", "target", "epochs", "cut_at", "cut_size")


def place(key: str, seed: int) -> Column:
    """Random place of a document in its source's order, from 0 to 2^31 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 33)


def with_plan(docs: DataFrame, plan: DataFrame, source: str = "source") -> DataFrame:
    """Documents with their source's row of the plan, moved only if there are very many sources."""
    plan = checkpointed(plan)
    few = plan.count() <= SENT_SOURCES
    return docs.join(F.broadcast(plan) if few else plan, F.col(source).eqNullSafe(F.col("mix_source")))


def taken_size(size: Column, key: str = "doc_id", seed: int = 0) -> Column:
    """How much of a document the mix takes over all epochs, with its plan's columns beside it."""
    at = place(key, seed)
    last = F.when(at < F.col("cut_at"), size).when(at == F.col("cut_at"), F.least(F.col("cut_size"), size)).otherwise(0)
    return (F.col("epochs") * size + last).cast("long")


def mix_documents(docs: DataFrame, plan: DataFrame, source: str = "source", key: str = "doc_id", seed: int = 0) -> DataFrame:
    """The mixed corpus: every document once for each epoch it is in, with the columns of ``docs``.

    Documents stay whole, so a source may fall short of its target by less
    than the one document that the cut goes through.
    """
    own = docs.columns
    joined = with_plan(docs, plan, source)
    copies = F.col("epochs") + F.when(place(key, seed) < F.col("cut_at"), 1).otherwise(0)
    return joined.withColumn("mix_copy", F.explode(F.array_repeat(F.lit(1), copies.cast("int")))).select(*own)

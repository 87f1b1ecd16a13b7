"""Table-level profiles across the market tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import profiling as prof
from candela.sources.tables import MARKET_TABLES, read_stored


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    return prof.table_shape({t: read_stored(spark, root, t) for t in MARKET_TABLES})


def duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    out = None
    for t in MARKET_TABLES:
        d = prof.duplicate_count(read_stored(spark, root, t)).select(
            F.lit(t).alias("table_name"), "n_rows", "n_distinct", "n_duplicates"
        )
        out = d if out is None else out.unionByName(d)
    return out

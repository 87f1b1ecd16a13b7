"""Query plans: one function per query, each taking ``(spark, data_root)``.

``data_root`` is a folder holding the market tables as parquet.  Functions
return a DataFrame; job queries also write the tables their job owns to a
fresh folder under the session's checkpoint directory and return the written
result.  Oracle SQL for DuckDB sits beside the queries it states.
"""

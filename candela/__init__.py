"""candela: market time-series analytics on Apache Spark.

Profiles and cleans price bars, builds bars from trades, derives technical
indicators, fits and scores price models, evaluates forecasts and derives
trading signals for many instruments at once, in batch and with Structured
Streaming.  Every operator maps DataFrames to DataFrames and is expressed
with Spark's built-in functions wherever they can state the semantics.
"""

__version__ = "0.1.0"

"""The served linear model table: validation, selection and storage.

A model is ``intercept + sum(coefficient_i * feature_i)`` over its ordered
feature list.  The table holds one row per model version and is small (one
row per trained model, never per bar), so a selected model is read to the
driver and turned into a native column expression: scoring needs no join and
no Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.operators.indicators import MODEL_INPUTS
from candela.sources.tables import SCHEMAS

#: Models put into service for a time, with the columns that scoring needs.
RELEASES = (
    "release_id long, symbol string, features array<string>, coefficients array<double>, intercept double, "
    "trained_at timestamp, released_at timestamp, withdrawn_at timestamp"
)

# Validation labels, in the order the checks run.
PROBLEMS = ("empty", "length_mismatch", "repeated_feature", "unknown_feature", "not_finite")


class ModelError(RuntimeError):
    """A requested model is missing, ambiguous or invalid."""


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def model_problem(allowed: Sequence[str] = MODEL_INPUTS) -> Column:
    """Why a row's features, coefficients and intercept are no usable model, or null."""
    allowed_arr = F.array(*[F.lit(a) for a in allowed])
    feats, coefs = F.col("features"), F.col("coefficients")
    n = F.size(feats)
    return (
        F.when(feats.isNull() | (n == 0), "empty")
        .when(coefs.isNull() | (F.size(coefs) != n), "length_mismatch")
        .when(F.size(F.array_distinct(feats)) != n, "repeated_feature")
        .when(F.size(F.array_except(feats, allowed_arr)) > 0, "unknown_feature")
        .when(
            F.col("intercept").isNull()
            | ~_finite(F.col("intercept"))
            | F.exists(coefs, lambda c: c.isNull() | ~_finite(c)),
            "not_finite",
        )
    )


def validate_models(models: DataFrame, allowed: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """One row per model with ``n_features``, ``valid``, ``problem`` and ``usable``.

    Names are compared exactly.  A model is usable when it is valid, active,
    and no other active valid model of the same name was trained later (ties:
    the larger model_id wins).
    """
    n = F.size("features")
    checked = models.withColumns(
        {"n_features": F.coalesce(n, F.lit(0)).cast("int"), "problem": model_problem(allowed)}
    ).withColumn("valid", F.col("problem").isNull())
    candidate = F.col("valid") & (F.col("status") == "active")
    w = Window.partitionBy("model_name", F.when(candidate, 1)).orderBy(
        F.col("trained_at").desc(), F.col("model_id").desc()
    )
    return checked.withColumn(
        "usable", candidate & (F.row_number().over(w) == 1)
    ).withColumn("usable", F.coalesce(F.col("usable"), F.lit(False)))


@dataclass(frozen=True)
class LinearModel:
    """A selected linear model, held on the driver."""

    model_id: int
    model_name: str
    symbol: str | None
    dialect: str
    features: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float

    def prediction(self) -> Column:
        """Native expression ``intercept + sum(coef * feature)`` in list order.

        NULL when any used feature is NULL.
        """
        expr = F.lit(self.intercept)
        for f, c in zip(self.features, self.coefficients):
            expr = expr + F.lit(c) * F.col(f)
        return expr

    def scope(self) -> Column:
        """Rows this model may score: its own symbol, or every symbol."""
        return F.lit(True) if self.symbol is None else (F.col("symbol") == self.symbol)


def select_model(
    models: DataFrame,
    model_name: str,
    available: Sequence[str],
    dialect: str | None = None,
) -> LinearModel:
    """The single active row named ``model_name``, checked before any scoring.

    Fails when there is none or several, when its dialect differs from
    ``dialect``, or when it names a feature outside ``available``.
    """
    rows = (
        models.filter((F.col("model_name") == model_name) & (F.col("status") == "active"))
        .limit(2)
        .collect()
    )
    if not rows:
        raise ModelError(f"no active model named {model_name!r}")
    if len(rows) > 1:
        raise ModelError(f"several active models named {model_name!r}")
    r = rows[0]
    feats = tuple(r["features"] or ())
    coefs = tuple(r["coefficients"] or ())
    if not feats:
        raise ModelError(f"model {model_name!r} lists no features")
    if len(feats) != len(coefs):
        raise ModelError(f"model {model_name!r}: {len(feats)} features but {len(coefs)} coefficients")
    if len(set(feats)) != len(feats):
        raise ModelError(f"model {model_name!r} lists a feature twice")
    unknown = [f for f in feats if f not in available]
    if unknown:
        raise ModelError(f"model {model_name!r} uses unknown features {unknown}")
    if dialect is not None and r["dialect"] != dialect:
        raise ModelError(f"model {model_name!r} has dialect {r['dialect']!r}, expected {dialect!r}")
    vals = (r["intercept"],) + coefs
    if any(v is None or v != v or v in (float("inf"), float("-inf")) for v in vals):
        raise ModelError(f"model {model_name!r} has a non-finite parameter")
    return LinearModel(
        model_id=r["model_id"],
        model_name=r["model_name"],
        symbol=r["symbol"],
        dialect=r["dialect"],
        features=feats,
        coefficients=tuple(float(c) for c in coefs),
        intercept=float(r["intercept"]),
    )


def save_models(models: DataFrame, path: str) -> None:
    """Store fitted models with every column that serving them needs."""
    models.select(*SCHEMAS["served_models"].fieldNames()).write.mode("overwrite").parquet(path)


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored model table; fails if the path holds none."""
    return spark.read.schema(SCHEMAS["served_models"]).parquet(path)


def publish_models(served: DataFrame, new: DataFrame) -> DataFrame:
    """The served table with ``new`` models added as active ones and their active predecessors of the same name retired."""
    columns = SCHEMAS["served_models"].fieldNames()
    replaced = new.select("model_name", F.lit(True).alias("replaced")).distinct()
    status = F.when(F.col("replaced") & (F.col("status") == "active"), "retired").otherwise(F.col("status"))
    kept = served.join(replaced, "model_name", "left").withColumn("status", status)
    return kept.select(*columns).union(new.withColumn("status", F.lit("active")).select(*columns))


def score_by_symbol(rows: DataFrame, models: DataFrame, inputs: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """Rows of symbols that have a model of their own, with its ``predicted_price``.

    ``models`` holds one valid model per symbol.  The prediction is NULL where a
    feature that the model uses is.
    """
    weights = models.select("symbol", "intercept", F.map_from_arrays("features", "coefficients").alias("weights"))
    predicted = F.col("intercept")
    for name in inputs:
        weight = F.try_element_at("weights", F.lit(name))
        predicted = predicted + F.when(weight.isNull(), 0.0).otherwise(weight * F.col(name))
    return rows.join(weights, "symbol").withColumn("predicted_price", predicted).drop("weights", "intercept")

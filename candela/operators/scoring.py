"""Scoring bars with a served linear model and attaching prediction errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.functions.columns import safe_div
from candela.sources.served_models import LinearModel


def score(df: DataFrame, model: LinearModel, out: str = "predicted_price") -> DataFrame:
    """Rows in the model's scope with its prediction added."""
    return df.filter(model.scope()).withColumn(out, model.prediction())


def with_prediction_errors(
    df: DataFrame,
    actual: str = "close",
    predicted: str = "predicted_price",
    scored_at: Column | None = None,
) -> DataFrame:
    """Absolute error, percentage error (NULL when actual is 0) and scoring time."""
    err = F.abs(F.col(predicted) - F.col(actual))
    cols = {
        "prediction_error": err,
        "prediction_error_pct": F.lit(100.0) * safe_div(err, F.col(actual)),
    }
    if scored_at is not None:
        cols["prediction_time"] = scored_at
    return df.withColumns(cols)

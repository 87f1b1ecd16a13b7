"""Price models on daily feature rows: splits, linear fits, scoring, scalers, sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import modeling as mdl
from candela.operators.cross_validation import cross_validate
from candela.operators.indicators import MODEL_INPUTS
from candela.operators.replay import replay_scores
from candela.plans.common import FEATURE_TABLE_COLUMNS, clean_bars, feature_rows, live_rows, model_rows
from candela.sources.served_models import (
    RELEASES,
    load_models,
    model_problem,
    publish_models,
    save_models,
    score_by_symbol,
    select_model,
    validate_models,
)
from candela.sources.sinks import checkpointed, run_folder, write_table
from candela.sources.tables import read_table, table_path


def random_split(spark: SparkSession, root: str) -> DataFrame:
    return mdl.with_random_split(clean_bars(spark, root)).select("symbol", "bar_date", "split")


def time_split(spark: SparkSession, root: str) -> DataFrame:
    return mdl.with_time_split(model_rows(spark, root)).select("symbol", "bar_date", "rn", "split")


def nonzero_features(spark: SparkSession, root: str) -> DataFrame:
    return mdl.nonzero_features(model_rows(spark, root))


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    rows = mdl.with_time_split(clean_bars(spark, root).filter(F.col("close") > 0))
    return rows.groupBy("symbol", "split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("bar_date").alias("first_date"), F.max("bar_date").alias("last_date")
    )


def run_linear_fit(spark: SparkSession, rows: DataFrame, model_path: str, name: str) -> DataFrame:
    """Fit per symbol, save the models as served ones of dialect offline and return the metrics."""
    rows = checkpointed(rows)
    models, metrics = mdl.fit_linear(rows)
    trained = rows.filter("split = 'train'").groupBy("symbol").agg(
        F.min("bar_date").alias("train_start"), F.max("bar_date").alias("train_end")
    )
    full_name = F.concat(F.lit(f"{name}_"), F.col("symbol"))
    save_models(
        models.join(trained, "symbol").withColumns(
            {
                "model_id": F.xxhash64(full_name, F.current_timestamp()),
                "model_name": full_name,
                "dialect": F.lit("offline"),
                "trained_at": F.current_timestamp(),
                "status": F.lit("active"),
            }
        ),
        model_path,
    )
    return metrics


def linear_price_model(spark: SparkSession, root: str) -> DataFrame:
    rows = mdl.with_random_split(model_rows(spark, root))
    return run_linear_fit(spark, rows, run_folder(spark, "linear_models") + "/models", "linear_same_bar")


def linear_price_model_time_split(spark: SparkSession, root: str) -> DataFrame:
    rows = mdl.with_time_split(model_rows(spark, root))
    return run_linear_fit(spark, rows, run_folder(spark, "linear_models_time") + "/models", "linear_same_bar_time")


def walk_forward_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-sample forecasts of each next daily close, refitted every month on all earlier bars."""
    return mdl.walk_forward(model_rows(spark, root))


def score_linear(spark: SparkSession, root: str, model_name: str = "linear_offline_pooled") -> DataFrame:
    model = select_model(read_table(spark, root, "served_models"), model_name, FEATURE_TABLE_COLUMNS)
    rows = feature_rows(spark, root).filter(model.scope())
    return rows.select("symbol", "bar_date", "close", model.prediction().alias("predicted_price"))


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    rows = mdl.with_time_split(model_rows(spark, root))
    return mdl.scaler_table(rows, ["close", *mdl.SEQUENCE_FEATURES])


def sequence_windows(spark: SparkSession, root: str) -> DataFrame:
    return mdl.sequence_windows(mdl.with_time_split(model_rows(spark, root)))


def run_live_refresh(spark: SparkSession, rows: DataFrame, served: DataFrame, out_dir: str) -> dict[str, str]:
    """Refit each symbol's live model on all sessions before the newest, publish it, and score the newest session.

    ``rows`` are live feature rows.  The served table with the new models is
    written first, and scoring uses what was written, after its validation.
    """
    paths, rows = {n: f"{out_dir}/{n}" for n in ("served_models", "predictions")}, checkpointed(rows)
    newest = rows.agg(F.max("session_date")).first()[0]
    history = rows.filter(F.col("session_date") < F.lit(newest))
    name = F.concat(F.lit("linear_live_"), F.lower("symbol"))
    trained = history.groupBy("symbol").agg(F.min("session_date").alias("train_start"), F.max("session_date").alias("train_end"))
    fitted = checkpointed(
        mdl.fit_all_rows(history, MODEL_INPUTS).join(trained, "symbol").withColumns(
            {
                "model_id": F.xxhash64(name, F.current_timestamp()), "model_name": name,
                "dialect": F.lit("live"), "trained_at": F.current_timestamp(),
            }
        )
    )
    save_models(publish_models(served, fitted), paths["served_models"])
    usable = validate_models(load_models(spark, paths["served_models"])).filter("usable and dialect = 'live'")
    current = usable.join(fitted.select("model_id", "n_train"), "model_id")
    scored = score_by_symbol(rows.filter(F.col("session_date") == F.lit(newest)), current).join(current.select("symbol", "n_train"), "symbol")
    write_table(scored.select("symbol", "bar_ts", "session_date", "close", "predicted_price", "n_train"), paths["predictions"])
    return paths


def live_model_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Prices of the newest session's bars, predicted by models refitted on all earlier sessions."""
    paths = run_live_refresh(spark, live_rows(spark, root), read_table(spark, root, "served_models"), run_folder(spark, "live_refresh"))
    return spark.read.parquet(paths["predictions"])


def next_close_cross_validation(spark: SparkSession, root: str) -> DataFrame:
    """Error of next-close models by strength of regularisation on held-out stretches of each symbol's history."""
    return cross_validate(model_rows(spark, root))


def run_scoring_replay(spark: SparkSession, rows: DataFrame, releases: DataFrame, out_dir: str) -> DataFrame:
    """Score live feature rows with the release in service at each; write the rejected releases with their problem."""
    checked = releases.withColumn("problem", model_problem())
    write_table(checked.filter("problem is not null"), f"{out_dir}/rejected_releases")
    scored = replay_scores(checkpointed(rows), checked.filter("problem is null"))
    return scored.select("symbol", "bar_ts", "session_date", "close", "release_id", "predicted_price", "prediction_error", "prediction_error_pct")


def scoring_replay(spark: SparkSession, root: str) -> DataFrame:
    """Every past minute bar, scored by the model that was in service at that moment."""
    releases = spark.read.schema(RELEASES).parquet(table_path(root, "model_releases"))
    return run_scoring_replay(spark, live_rows(spark, root), releases, run_folder(spark, "scoring_replay"))

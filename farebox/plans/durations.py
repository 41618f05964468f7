"""Predict green taxi trip duration in minutes, using a user-supplied model or a trained regression model."""

import logging
import math
from datetime import date
from typing import NamedTuple

import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.user_code import BatchModel, predict
from farebox.sources.tables import read_table, read_trips
from farebox.workspace import new_output_path

log = logging.getLogger(__name__)

FEATURE_COLUMNS = (
    "vendorid",
    "lpep_pickup_datetime",
    "pulocationid",
    "dolocationid",
    "trip_distance",
)
MINUTES_PER_MILE = 5
MAX_MILES = 100
MAX_MINUTES = 180

_MIN_MILES = 0.1
_DAILY_HARMONICS = (1, 2, 3)


def distance_rule(trips: pd.DataFrame) -> pd.Series:
    """Predict duration with a baseline of five minutes per mile."""
    return trips["trip_distance"] * MINUTES_PER_MILE


def score_in_batches(trips: DataFrame, model: BatchModel = distance_rule) -> DataFrame:
    """Add ``predicted_duration`` by running batch inference on ``FEATURE_COLUMNS``."""
    return trips.withColumn("predicted_duration", predict(model, FEATURE_COLUMNS))


def filter_usable_trips(trips: DataFrame) -> DataFrame:
    """Add ``actual_duration`` in minutes to canonical trips and drop implausible distances and durations."""
    elapsed_seconds = F.expr(
        "CAST(dropoff_datetime - pickup_datetime AS decimal(18, 6))"
    )
    trips_with_duration = trips.withColumn(
        "actual_duration", elapsed_seconds.cast("double") / 60
    )
    miles = F.col("trip_distance")
    minutes = F.col("actual_duration")
    return trips_with_duration.where(
        (miles > 0) & (miles < MAX_MILES) & (minutes > 0) & (minutes <= MAX_MINUTES)
    )


def _with_features(trips: DataFrame) -> DataFrame:
    """Add a ``features`` vector: log-distance terms, plus a weekend flag and time-of-day Fourier terms for traffic."""
    log_miles = f"ln(greatest(trip_distance, {_MIN_MILES}D))"
    angle = "2 * pi() * (hour(pickup_datetime) * 60 + minute(pickup_datetime)) / 1440"
    terms = [log_miles, f"pow({log_miles}, 2)", "double(weekday(pickup_datetime) >= 5)"]
    terms += [
        f"{trig_func}({harmonic} * {angle})"
        for harmonic in _DAILY_HARMONICS
        for trig_func in ("sin", "cos")
    ]
    feature_exprs = {
        f"_term_{index}": F.expr(f"coalesce({term}, 0)")
        for index, term in enumerate(terms)
    }
    assembler = VectorAssembler(inputCols=list(feature_exprs), outputCol="features")
    return assembler.transform(trips.withColumns(feature_exprs)).drop(*feature_exprs)


def train_model(usable_trips: DataFrame, model_path: str) -> None:
    """Fit a linear regression of log duration on the output of ``filter_usable_trips`` and save it to a new path.

    The log transform makes traffic effects multiplicative, limits the influence of outliers, and yields predictions
    close to the median, which suits mean absolute error. The normal equation solver needs one pass over the data.
    """
    training_df = _with_features(usable_trips).withColumn(
        "label", F.ln("actual_duration")
    )
    LinearRegression(solver="normal", regParam=0.001).fit(training_df).save(model_path)


def score_with_model(trips: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_duration`` from a saved model, clamped between one second and three hours."""
    scored = LinearRegressionModel.load(model_path).transform(_with_features(trips))
    minutes = F.least(
        F.greatest(F.exp("prediction"), F.lit(1 / 60)), F.lit(MAX_MINUTES)
    )
    return scored.select(*trips.columns, minutes.alias("predicted_duration"))


class ErrorMetrics(NamedTuple):
    """Mean absolute error of the model and the baseline rule, in minutes. Both are NaN if no rows were scored."""

    model: float
    rule: float


def evaluate_predictions(scored: DataFrame) -> ErrorMetrics:
    """Compute the mean absolute error of the model and the baseline rule on trips with a known duration."""
    errors = scored.selectExpr(
        "avg(abs(predicted_duration - actual_duration))",
        f"avg(abs(trip_distance * {MINUTES_PER_MILE} - actual_duration))",
    ).first()
    return ErrorMetrics(*(math.nan if error is None else error for error in errors))


def train_and_score(
    trips: DataFrame, model_path: str, first_scored_month: date
) -> tuple[DataFrame, ErrorMetrics]:
    """Train on usable trips from files before ``first_scored_month``, then score the rest with the saved model."""
    usable_trips = filter_usable_trips(trips)
    is_holdout = F.col("file_month") >= first_scored_month
    train_model(usable_trips.where(~is_holdout), model_path)
    scored = score_with_model(usable_trips.where(is_holdout), model_path)
    metrics = evaluate_predictions(scored)
    log.info(
        "Mean absolute error: model %.2f minutes, distance rule %.2f minutes", *metrics
    )
    return scored, metrics


def batch_duration_scoring(
    spark: SparkSession, data_dir: str, model: BatchModel = distance_rule
) -> DataFrame:
    """Score every green taxi trip using batch inference."""
    return score_in_batches(
        read_table(spark, data_dir, "green_trips").select("row_no", *FEATURE_COLUMNS),
        model,
    )


def trip_duration_model(
    spark: SparkSession, data_dir: str, first_scored_month: date = date(2025, 1, 1)
) -> DataFrame:
    """Train a duration model on earlier green taxi files and return its predictions for the holdout months."""
    trips = read_trips(spark, data_dir, "green")
    scored, _ = train_and_score(
        trips, new_output_path(spark, "duration-model"), first_scored_month
    )
    return scored.select("row_no", "actual_duration", "predicted_duration")


BATCH_DURATION_SCORING_SQL = """
SELECT row_no, vendorid, lpep_pickup_datetime, pulocationid, dolocationid, trip_distance,
       trip_distance * 5 AS predicted_duration
FROM green_trips
"""

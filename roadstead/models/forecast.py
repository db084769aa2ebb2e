"""One-hour-ahead port dwell forecasting using linear regression on lag and rolling features."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstead.functions.times import timestamp_literal
from roadstead.models.context import with_recent_history
from roadstead.scratch import checkpoint
from roadstead.sources.tables import literal_table

# The target is the hour-over-hour change, since dwell reverts to its recent and baseline means.
_FEATURE_EXPRS = (
    "previous_dwell",
    "recent_dwell - previous_dwell",
    "usual_dwell - previous_dwell",
    "usual_dwell * zeroifnull(previous_weather)",
)

# Errors grow with dwell, so weight samples inversely to keep rare spikes from dominating the fit.
_SAMPLE_WEIGHT_EXPR = "1 / (0.25 + abs(recent_dwell))"


def _build_examples(features: DataFrame) -> DataFrame:
    """Build model inputs for port-hours with a non-null dwell in the previous hour."""
    examples = with_recent_history(features).filter("previous_dwell IS NOT NULL")
    return examples.withColumn("inputs", F.array(*map(F.expr, _FEATURE_EXPRS)))


def train_forecast(features: DataFrame, end_time: datetime, path: str) -> None:
    """Train on port-hours before `end_time` and save the model to `path`, which must not exist."""
    examples = _build_examples(
        features.filter(F.col("time") < timestamp_literal(end_time))
    )
    labelled = examples.filter("avg_dwell IS NOT NULL").selectExpr(
        "inputs",
        "avg_dwell - previous_dwell AS label",
        f"{_SAMPLE_WEIGHT_EXPR} AS weight",
    )
    # Add an all-zero example so the model predicts no change when there is no history.
    prior = literal_table(
        features.sparkSession,
        [([0.0] * len(_FEATURE_EXPRS), 0.0, 1.0)],
        "inputs ARRAY<DOUBLE>, label DOUBLE, weight DOUBLE",
    )
    training_data = checkpoint(labelled.unionByName(prior))
    estimator = LinearRegression(weightCol="weight", regParam=1e-3, solver="normal")
    model = estimator.fit(
        training_data.withColumn("features", array_to_vector("inputs"))
    )
    model.save(path)


def forecast_dwell(features: DataFrame, start_time: datetime, path: str) -> DataFrame:
    """Compute `predicted_dwell` with the saved model for port-hours from `start_time` onward.

    Hours without a dwell in the previous hour are skipped. A row's own values are not model
    inputs, so an upcoming hour can be forecast by appending a placeholder row for it.
    """
    examples = _build_examples(features).filter(
        F.col("time") >= timestamp_literal(start_time)
    )
    model = LinearRegressionModel.load(path)
    return model.transform(
        examples.withColumn("features", array_to_vector("inputs"))
    ).selectExpr(
        "port_id",
        "time",
        "avg_dwell AS actual_dwell",
        "previous_dwell",
        "greatest(previous_dwell + prediction, 0) AS predicted_dwell",
    )

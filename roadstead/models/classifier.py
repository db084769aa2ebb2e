"""Logistic regression classifier for disrupted port-hours, trained on logged incidents."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstead.functions.times import timestamp_literal
from roadstead.models.context import with_recent_history
from roadstead.operators.incidents import label_disruptions
from roadstead.scratch import checkpoint
from roadstead.sources.tables import literal_table

_LOG_RECENT_DWELL = "log1p(greatest(coalesce(recent_dwell, avg_dwell), 0))"
_LOG_BASELINE_DWELL = "log1p(greatest(coalesce(usual_dwell, avg_dwell), 0))"

# Disruptions appear as dwell and traffic above the port's baseline, often in bad weather. The
# baseline itself is not a feature: an unclosed incident would make the model memorize its port.
_FEATURE_EXPRS = (
    "log1p(greatest(avg_dwell, 0))",
    "double(avg_dwell IS NULL)",
    _LOG_RECENT_DWELL,
    f"greatest({_LOG_RECENT_DWELL} - {_LOG_BASELINE_DWELL}, 0)",
    "ln(vessel_count / coalesce(usual_count, vessel_count))",
    "zeroifnull(weather_score)",
)

# Use strong regularization because the labels come from a manually maintained incident log.
_REG_PARAM = 0.04


def _with_model_features(features: DataFrame) -> DataFrame:
    inputs = F.array(*map(F.expr, _FEATURE_EXPRS)).alias("inputs")
    return with_recent_history(features).select("port_id", "time", inputs)


def train_classifier(
    features: DataFrame, incidents: DataFrame, end_time: datetime, path: str
) -> None:
    """Train on port-hours before `end_time` and save the model to `path`, which must not exist."""
    history = _with_model_features(
        features.filter(F.col("time") < timestamp_literal(end_time))
    )
    labelled = label_disruptions(history, incidents).selectExpr(
        "inputs", "double(disrupted) label"
    )
    # Add one all-zero example per class so the model can be fit even if the incident log is empty.
    prior = literal_table(
        features.sparkSession,
        [([0.0] * len(_FEATURE_EXPRS), label) for label in (0.0, 1.0)],
        "inputs ARRAY<DOUBLE>, label DOUBLE",
    )
    training_data = checkpoint(labelled.unionByName(prior))
    estimator = LogisticRegression(regParam=_REG_PARAM, tol=1e-4)
    model = estimator.fit(
        training_data.withColumn("features", array_to_vector("inputs"))
    )
    model.save(path)


def predict_disruption_probability(
    features: DataFrame, start_time: datetime, path: str
) -> DataFrame:
    """Predict the disruption `probability` per port-hour from `start_time` with the saved model."""
    inputs = _with_model_features(features).filter(
        F.col("time") >= timestamp_literal(start_time)
    )
    model = LogisticRegressionModel.load(path)
    scored = model.transform(inputs.withColumn("features", array_to_vector("inputs")))
    return scored.select(
        "port_id", "time", vector_to_array("probability")[1].alias("probability")
    )

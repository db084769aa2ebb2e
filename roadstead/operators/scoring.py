"""Score, flag and label port-hours.

Scaling bounds and thresholds are global statistics. Each step computes them unless precomputed
values are passed in, which allows a stream to be scored against a fixed historical snapshot.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstead import schemas
from roadstead.config import DEFAULT_MODEL, RiskModel, Weights
from roadstead.functions import risk
from roadstead.functions.numbers import nan_to_null, sql_double
from roadstead.operators.features import SummarizedFeatures, summarize_features
from roadstead.operators.graph import graph_risk
from roadstead.operators.quantiles import compute_exact_quantiles
from roadstead.operators.smoothing import temporal_risk
from roadstead.operators.statistics import compute_column_extrema
from roadstead.scratch import prepare_lookup_table, checkpoint_to_parquet

# Maps each normalized signal to its source column.
SIGNAL_COLUMNS = {
    "a_norm": "anomaly_score",
    "g_norm": "graph_risk",
    "e_norm": "weather_score",
}

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


class RiskThresholds(NamedTuple):
    """Total risk thresholds above which a port-hour is elevated, critical or flagged as high risk."""

    elevated_cut: float | None
    critical_cut: float | None
    high_cut: float | None


def join_graph_risk(features: DataFrame, graph_scores: DataFrame) -> DataFrame:
    """Join each port's network risk to its hourly rows as `graph_risk`."""
    port_risk_df = graph_scores.select(
        "port_id", nan_to_null("final_risk").alias("graph_risk")
    )
    return features.join(port_risk_df, "port_id", "left")


def compute_signal_extrema(signals: DataFrame) -> dict[str, float | None]:
    """Return the min and max of each signal, named as in `compute_column_extrema`."""
    return (
        compute_column_extrema(signals, list(SIGNAL_COLUMNS.values())).first().asDict()
    )


def minmax_normalize(
    signals: DataFrame, extrema: Mapping[str, float | None] | None = None
) -> DataFrame:
    """Add the three signals, min-max scaled to [0, 1]."""
    bounds = extrema or compute_signal_extrema(signals)
    return signals.withColumns(
        {
            scaled_col: risk.minmax_scale(
                raw_col, bounds[f"min_{raw_col}"], bounds[f"max_{raw_col}"]
            )
            for scaled_col, raw_col in SIGNAL_COLUMNS.items()
        }
    )


def apply_signal_weights(
    normalized_df: DataFrame, weights: Weights = DEFAULT_MODEL.weights
) -> DataFrame:
    """Add `baseline_risk`, `total_system_risk` and their difference, `risk_delta`."""
    return normalized_df.withColumns(
        {
            "baseline_risk": risk.baseline_risk("a_norm", "e_norm", weights),
            "total_system_risk": risk.total_system_risk(*SIGNAL_COLUMNS, weights),
        }
    ).withColumn("risk_delta", risk.risk_delta("total_system_risk", "baseline_risk"))


def _score_once(
    summarized: SummarizedFeatures, graph_scores: DataFrame, model: RiskModel
) -> DataFrame:
    risk_lookup = prepare_lookup_table(graph_scores)
    extrema = compute_signal_extrema(join_graph_risk(summarized.outline, risk_lookup))
    signals = checkpoint_to_parquet(join_graph_risk(summarized.features, risk_lookup))
    return apply_signal_weights(minmax_normalize(signals, extrema), model.weights)


def score(
    features: DataFrame | SummarizedFeatures,
    graph_scores: DataFrame,
    model: RiskModel = DEFAULT_MODEL,
) -> DataFrame:
    """Return port-hours with their anomaly score, network risk, normalized signals and risk scores.

    `features` is read once to summarize it, unless already summarized, and once to join it with
    `graph_scores`. The join result is checkpointed, so later passes read only the columns they
    need and recompute only cheap arithmetic.
    """
    summarized = (
        features
        if isinstance(features, SummarizedFeatures)
        else summarize_features(features)
    )
    return _score_once(summarized, graph_scores, model)


def score_with_propagation(
    features: DataFrame, routes: DataFrame, model: RiskModel = DEFAULT_MODEL
) -> DataFrame:
    """Like `score`, with the network risk propagated along `routes` first."""
    summarized = summarize_features(features)
    return _score_once(summarized, graph_risk(summarized.outline, routes, model), model)


def compute_exact_thresholds(
    scored_df: DataFrame, model: RiskModel = DEFAULT_MODEL
) -> RiskThresholds:
    """Compute the model's thresholds as exact quantiles of the total risk."""
    (risk_quantiles,) = compute_exact_quantiles(
        scored_df, ["total_system_risk"], model.quantiles
    ).values()
    return RiskThresholds(*risk_quantiles.values)


def estimate_thresholds(
    scored_df: DataFrame, model: RiskModel = DEFAULT_MODEL
) -> RiskThresholds:
    """Estimate the model's thresholds in one pass, as approximate quantiles of the total risk."""
    approx_quantiles = F.percentile_approx(
        "total_system_risk", list(model.quantiles), QUANTILE_ACCURACY
    )
    return RiskThresholds(
        *(scored_df.agg(approx_quantiles).first()[0] or (None, None, None))
    )


def add_risk_labels(scored_df: DataFrame, thresholds: RiskThresholds) -> DataFrame:
    """Add `high_risk_flag` and `final_status`."""
    risk_col = "total_system_risk"
    return scored_df.withColumns(
        {
            "high_risk_flag": risk.exceeds_threshold(risk_col, thresholds.high_cut),
            "final_status": risk.risk_status(
                risk_col, thresholds.elevated_cut, thresholds.critical_cut
            ),
        }
    )


def label_with_exact_thresholds(
    scored_df: DataFrame, model: RiskModel = DEFAULT_MODEL
) -> DataFrame:
    """Add risk labels using exact quantiles of `scored_df` as thresholds."""
    return add_risk_labels(scored_df, compute_exact_thresholds(scored_df, model))


def label_with_approx_thresholds(
    scored_df: DataFrame, model: RiskModel = DEFAULT_MODEL
) -> DataFrame:
    """Add risk labels using approximate thresholds, and include the thresholds as columns."""
    thresholds = estimate_thresholds(scored_df, model)
    threshold_cols = {
        name: F.expr(sql_double(value)) for name, value in thresholds._asdict().items()
    }
    return add_risk_labels(scored_df.withColumns(threshold_cols), thresholds)


def build_smoothed_report(
    labelled_df: DataFrame, model: RiskModel = DEFAULT_MODEL
) -> DataFrame:
    """Add the smoothed risk and select the report columns, sorted by port and time."""
    return temporal_risk(labelled_df, model.decay).select(
        *schemas.names(schemas.REPORT)
    )


def build_risk_report(
    features: DataFrame, graph_scores: DataFrame, model: RiskModel = DEFAULT_MODEL
) -> DataFrame:
    """Build the report by scoring, flagging, labelling and smoothing every port-hour."""
    return build_smoothed_report(
        label_with_exact_thresholds(score(features, graph_scores, model), model), model
    )

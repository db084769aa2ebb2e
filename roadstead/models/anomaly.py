"""Unsupervised anomaly detection over dwell time, traffic, weather and time of day.

The dwell z-score flags every hour at a consistently slow port. This model instead learns a
baseline for each port and hour of day, along with the covariance of the residuals. A row's score
is its Mahalanobis distance from the baseline, scaled to approximate a z-score. Negative deviations
are down-weighted, since calm weather and short waits rarely indicate a problem.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstead.scratch import prepare_lookup_table

# Dwell must come last so that a missing value doesn't affect the other whitened components.
_SIGNALS = {
    "traffic": "ln(vessel_count)",
    "weather": "zeroifnull(weather_score)",
    "dwell": "log1p(abs(avg_dwell))",
}

# Shrinkage toward the global baseline: a port's own mean gets half the weight at this many rows.
_PRIOR_ROWS = 2

# Keeps the covariance invertible when a signal is constant.
_VARIANCE_FLOOR = 1e-6

_SHORTFALL_WEIGHT = 0.5
_INLIER_THRESHOLD = 2.0
ANOMALY_THRESHOLD = 3.0


def _compute_residuals(df: DataFrame, baseline: DataFrame, join_key: str) -> DataFrame:
    """Subtract from each signal its `baseline` value for the row's `join_key`."""
    levels = baseline.select(join_key, F.struct(*_SIGNALS).alias("level"))
    residuals = {
        name: F.expr(f"{name} - zeroifnull(level.{name})") for name in _SIGNALS
    }
    return df.join(levels, join_key, "left").withColumns(residuals).drop("level")


@dataclass(frozen=True)
class _Normal:
    """Baseline model: signal means by hour of day, per-port offsets and residual covariance."""

    by_hour: DataFrame
    by_port: DataFrame
    covariance: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, by_hour: DataFrame) -> "_Normal":
        hour_adjusted = _compute_residuals(df, by_hour, "hour_of_day")
        offsets = [
            (F.sum(name) / (F.count(name) + _PRIOR_ROWS)).alias(name)
            for name in _SIGNALS
        ]
        by_port = prepare_lookup_table(hour_adjusted.groupBy("port_id").agg(*offsets))
        moment_exprs = [
            f"zeroifnull(avg({a} * {b}))" for a in _SIGNALS for b in _SIGNALS
        ]
        moments = (
            _compute_residuals(hour_adjusted, by_port, "port_id")
            .selectExpr(*moment_exprs)
            .first()
        )
        dim = len(_SIGNALS)
        covariance = np.reshape(moments, (dim, dim)) + _VARIANCE_FLOOR * np.eye(dim)
        return cls(by_hour, by_port, covariance)

    def _squared_distance(self) -> Column:
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance)).tolist()
        whitened = [
            sum(F.col(name) * coef for name, coef in zip(_SIGNALS, row[: i + 1]))
            for i, row in enumerate(whitening)
        ]
        magnitudes = [F.greatest(z, -_SHORTFALL_WEIGHT * z) for z in whitened]
        return sum(F.zeroifnull(magnitude**2) for magnitude in magnitudes)

    def score(self, df: DataFrame) -> DataFrame:
        """Add `anomaly_score` and `main_signal`, the signal with the largest absolute z-score."""
        observed = df.withColumn("observed", F.struct(*df.columns))
        hour_adjusted = _compute_residuals(observed, self.by_hour, "hour_of_day")
        # The Wilson-Hilferty transform makes distances over two and three signals comparable.
        num_signals = F.size(F.array_compact(F.array(*_SIGNALS)))
        variance = 2 / (9 * num_signals)
        score = (
            F.cbrt(self._squared_distance() / num_signals) - 1 + variance
        ) / F.sqrt(variance)
        stddevs = np.sqrt(np.diag(self.covariance)).tolist()
        abs_z_scores = [
            F.struct((F.abs(name) / stddev).alias("size"), F.lit(name).alias("name"))
            for name, stddev in zip(_SIGNALS, stddevs)
        ]
        return _compute_residuals(hour_adjusted, self.by_port, "port_id").select(
            "observed.*",
            score.alias("anomaly_score"),
            F.greatest(*abs_z_scores)["name"].alias("main_signal"),
        )


def detect_anomalies(features: DataFrame) -> DataFrame:
    """Return `anomaly_score`, `main_signal` and `is_anomaly` for each port-hour.

    The model is fitted twice, the second time on the inliers from the first fit, so that a long
    disruption does not contaminate its port's baseline.
    """
    signal_exprs = [f"{expr} AS {name}" for name, expr in _SIGNALS.items()]
    signals = features.selectExpr(
        "port_id", "time", "hour(time) AS hour_of_day", *signal_exprs
    )
    by_hour = prepare_lookup_table(
        signals.groupBy("hour_of_day").agg(*[F.avg(s).alias(s) for s in _SIGNALS])
    )
    inliers = (
        _Normal.fit(signals, by_hour)
        .score(signals)
        .filter(f"anomaly_score < {_INLIER_THRESHOLD}")
    )
    scored = _Normal.fit(inliers, by_hour).score(signals)
    is_anomaly = (F.col("anomaly_score") > ANOMALY_THRESHOLD).alias("is_anomaly")
    return scored.select("port_id", "time", "anomaly_score", "main_signal", is_anomaly)

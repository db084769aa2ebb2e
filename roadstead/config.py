"""Risk model constants and configurable parameters."""

from dataclasses import dataclass

# Port assigned to pings outside every latitude band.
SEA = "SEA"

# Speed in knots below which a vessel is considered stationary.
STATIONARY_SPEED_THRESHOLD = 1.0

# Wind speed (m/s) and rainfall (mm per hour) at which either alone gives the maximum weather score.
FULL_SCORE_WIND = 20.0
FULL_SCORE_RAIN = 10.0

# Added to the range in min-max scaling, so that a constant column scales to 0.
SCALE_EPSILON = 1e-6

# Risk classes from lowest to highest.
STATUSES = ("STABLE", "ELEVATED", "CRITICAL")

# Network risk contribution above which a port-hour is labeled as cascading.
CASCADE_DELTA_THRESHOLD = 0.2

# Peak risk thresholds above which a port's severity is orange and red, respectively.
SEVERITY_THRESHOLDS = (0.3, 0.5)

# Row counts for the risk trend's moving average window and for table previews.
TREND_ROWS = 5
PREVIEW_ROWS = 5


@dataclass(frozen=True)
class Weights:
    """Weights of dwell anomaly, network risk and weather in the total risk."""

    anomaly: float = 0.5
    network: float = 0.3
    weather: float = 0.2


@dataclass(frozen=True)
class RiskModel:
    """Parameters for computing a risk report from port-hour features.

    Attributes:
        gamma: Fraction of upstream risk propagated to a port in each step.
        steps: Number of propagation steps, i.e. the maximum number of hops along routes.
        weights: Weights of the three signals in the total risk.
        elevated_quantile: Totals above this quantile are ELEVATED.
        critical_quantile: Totals above this quantile are CRITICAL.
        high_risk_quantile: Totals above this quantile are flagged as high risk.
        decay: Weight of each row in the smoothed risk, relative to the next row.
    """

    gamma: float = 0.75
    steps: int = 3
    weights: Weights = Weights()
    elevated_quantile: float = 0.33
    critical_quantile: float = 0.66
    high_risk_quantile: float = 0.9
    decay: float = 0.7

    def __post_init__(self) -> None:
        if self.steps < 0:
            raise ValueError(f"steps must not be negative, got {self.steps}")
        if not 0 < self.decay < 1:
            raise ValueError(
                f"decay must lie strictly between 0 and 1, got {self.decay}"
            )
        if not all(0 <= quantile <= 1 for quantile in self.quantiles):
            raise ValueError(
                f"quantiles must lie between 0 and 1, got {self.quantiles}"
            )
        if self.elevated_quantile > self.critical_quantile:
            raise ValueError("elevated_quantile must not exceed critical_quantile")

    @property
    def quantiles(self) -> tuple[float, float, float]:
        """The elevated, critical and high-risk quantiles, in that order."""
        return self.elevated_quantile, self.critical_quantile, self.high_risk_quantile


DEFAULT_MODEL = RiskModel()

"""Port congestion and disruption analytics on Apache Spark."""

from roadstead.config import RiskModel, Weights
from roadstead.session import build_session

__all__ = ["RiskModel", "Weights", "build_session"]

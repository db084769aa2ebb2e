"""Shared fixtures for testing the operators on small tables of edge-case documents."""

import pytest
from pyspark.sql import DataFrame


@pytest.fixture
def small_hot_keys(monkeypatch) -> None:
    """Lower the hot-key threshold so that small tables are salted too."""
    monkeypatch.setattr("roadstead.operators.shaping.LARGE_GROUP", 4)

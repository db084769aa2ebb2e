"""Numeric parsing helpers, and statistics that return null when undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"r'^ *+(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN) *+\z'"


def sql_double(value: float | None) -> str:
    """Return a SQL expression for the exact double value, including null and infinity."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def parse_number(text: str) -> Column:
    """Parse a decimal number or `NaN`, else null. A plain cast also accepts `1d` and `0x1p3`."""
    return F.expr(
        f"CASE WHEN {text} RLIKE {_NUMBER_PATTERN} THEN try_cast({text} AS DOUBLE) END"
    )


def nan_to_null(value: str) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any number."""
    return F.expr(f"nanvl({value}, NULL)")


def is_missing(value: str) -> Column:
    """Check whether a number is null or NaN."""
    return F.expr(f"isnull({value}) OR isnan({value})")


def sample_stddev(value: str) -> Column:
    """Compute a group's sample standard deviation, returning exactly 0 if all values are equal.

    Merging partial aggregates can give a tiny nonzero result for equal values, and dividing by it
    would amplify floating-point error into large scores.
    """
    return F.expr(
        f"CASE WHEN min({value}) < max({value}) THEN stddev_samp({value}) "
        f"WHEN count({value}) > 1 THEN 0 END"
    )


def correlation(left: str, right: str) -> Column:
    """Compute a group's Pearson correlation, returning null if either column is constant.

    The two columns must be null on the same rows.
    """
    denominator = f"stddev_pop({left}) * stddev_pop({right})"
    return F.expr(
        f"CASE WHEN min({left}) < max({left}) AND min({right}) < max({right}) AND {denominator} > 0 "
        f"THEN greatest(-1, least(1, covar_pop({left}, {right}) / ({denominator}))) END"
    )

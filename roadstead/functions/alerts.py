"""Column expressions for labeling and formatting alerts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadstead.config import CASCADE_DELTA_THRESHOLD
from roadstead.functions.numbers import is_missing, nan_to_null
from roadstead.functions.times import utc_now

# Alert line layout: minimum widths of time, port, risk and status; the threat label comes last.
_COLUMN_WIDTHS = (10, 10, 10, 12)
_SEPARATOR = " | "
_RISK_DECIMALS = 4
_MISSING_VALUE_TEXT = "nan"

CASCADING = "CASCADING RISK"
NORMAL = "NORMAL"


def threat_label(delta: str, threshold: float = CASCADE_DELTA_THRESHOLD) -> Column:
    """Label a row as cascading if its network risk contribution exceeds `threshold`."""
    return F.when(nan_to_null(delta) > threshold, CASCADING).otherwise(NORMAL)


def _pad_right(text: Column, width: int) -> Column:
    text = F.coalesce(text, F.lit(_MISSING_VALUE_TEXT))
    return F.rpad(text, F.greatest(F.length(text), F.lit(width)), " ")


def _format_risk(risk: str) -> Column:
    """Format the risk, rounding its exact binary value as C and Python do; null if missing.

    Floating-point error in scaling can create a false rounding tie. The high and low bits each
    scale exactly, so their sum shows which side of the tie the true value is on.
    """
    scale = f"1e{_RISK_DECIMALS}"
    scaled = f"(({risk}) * {scale})"
    high_bits = f"double(float({risk}))"
    tie_sign = (
        f"signum({high_bits} * {scale} - {scaled} + (({risk}) - {high_bits}) * {scale})"
    )
    rounded = f"rint(if(abs({scaled} % 1) = 0.5, {scaled} + {tie_sign} / 4, {scaled})) / {scale}"
    return F.when(
        ~is_missing(risk), F.format_string(f"%.{_RISK_DECIMALS}f", F.expr(rounded))
    )


def format_alert(
    port: str, risk: str, status: str, threat: str, clock: str | None = None
) -> Column:
    """Format a console alert line, timestamped with `clock` or the UTC processing time."""
    timestamp = F.lit(clock) if clock else F.substring(utc_now().cast("string"), 12, 8)
    fields = map(
        _pad_right,
        (timestamp, F.expr(port), _format_risk(risk), F.expr(status)),
        _COLUMN_WIDTHS,
    )
    return F.concat_ws(_SEPARATOR, *fields, F.expr(threat))

"""Per-vessel risk exposure and network risk along observed routes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstead.config import DEFAULT_MODEL, RiskModel
from roadstead.functions.times import HOUR
from roadstead.operators.dwell import (
    merge_dwell_sums,
    compute_dwell_sums,
    track_block_expr,
    aggregate_track_points,
)
from roadstead.operators.features import (
    anomaly_score,
    build_features_from_sums,
    build_port_hour_features,
)
from roadstead.operators.graph import risk_vertices
from roadstead.operators.network import explain_risk
from roadstead.operators.scoring import score_with_propagation
from roadstead.operators.tracks import aggregate_route_traffic, find_voyages
from roadstead.scratch import checkpoint


def vessel_risk_exposure(
    in_port_pings: DataFrame,
    weather: DataFrame,
    routes: DataFrame,
    model: RiskModel = DEFAULT_MODEL,
) -> DataFrame:
    """Compute each vessel's total dwell, risk-weighted dwell and peak port-hour risk.

    Pings are aggregated once per vessel, port and hour, then reused for scoring and the result.
    """
    vessel_dwell = checkpoint(
        compute_dwell_sums(
            aggregate_track_points(in_port_pings),
            track_block_expr(in_port_pings),
            by=["vessel_id"],
        )
    )
    features = checkpoint(
        build_features_from_sums(merge_dwell_sums(vessel_dwell), weather)
    )
    scored = score_with_propagation(features, routes, model)
    dwell_hours = F.col("dwell_seconds") / HOUR
    return (
        vessel_dwell.join(
            scored.select("port_id", "time", "total_system_risk"), ["port_id", "time"]
        )
        .groupBy("vessel_id")
        .agg(
            F.sum("vessel_count").alias("pings"),
            F.count_distinct("port_id").alias("ports_visited"),
            (F.sum("dwell_seconds") / HOUR).alias("dwell_hours"),
            F.zeroifnull(F.sum(dwell_hours * F.col("total_system_risk"))).alias(
                "risk_hours"
            ),
            F.max("total_system_risk").alias("peak_risk"),
        )
    )


def observed_route_risk(
    in_port_pings: DataFrame, model: RiskModel = DEFAULT_MODEL, min_vessels: int = 2
) -> DataFrame:
    """Compute network risk along routes sailed by at least `min_vessels` vessels.

    The default of 2 filters out spurious routes caused by distant transponders sharing an ID.
    """
    vertices = risk_vertices(
        anomaly_score(checkpoint(build_port_hour_features(in_port_pings)))
    )
    routes = aggregate_route_traffic(find_voyages(in_port_pings)).filter(
        F.col("vessels") >= min_vessels
    )
    return explain_risk(vertices, routes, model)

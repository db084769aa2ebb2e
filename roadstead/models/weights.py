"""Fit the weights of the three risk signals to logged disruptions."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstead.operators.incidents import label_disruptions
from roadstead.operators.scoring import SIGNAL_COLUMNS
from roadstead.sources.tables import literal_table


def fit_weights(scored: DataFrame, incidents: DataFrame) -> DataFrame:
    """Fit least-squares weights that predict disruptions from the scaled signals.

    The fit needs only means and covariances, which are computed in a single aggregation. If
    signals are constant or collinear, the minimum-norm solution is returned.
    """
    signals = list(SIGNAL_COLUMNS)
    complete_rows = scored.select("port_id", "time", *signals).dropna()
    training_data = label_disruptions(complete_rows, incidents).withColumn(
        "label", F.expr("int(disrupted)")
    )
    row_count, disrupted_count, means, nonconstant_mask, covariances = (
        training_data.agg(
            F.count("*"),
            F.count_if("disrupted"),
            F.array(*map(F.avg, signals)),
            F.array(*[F.min(signal) < F.max(signal) for signal in signals]),
            F.array(
                *[
                    F.array(*[F.covar_pop(a, b) for b in (*signals, "label")])
                    for a in signals
                ]
            ),
        ).first()
    )
    weights = [None] * (len(signals) + 1)
    if row_count:
        augmented_matrix = np.array(covariances) * np.outer(
            nonconstant_mask, [*nonconstant_mask, True]
        )
        coefficients = np.linalg.lstsq(
            augmented_matrix[:, :-1], augmented_matrix[:, -1]
        )[0]
        weights = [
            float(disrupted_count / row_count - coefficients @ means),
            *coefficients.tolist(),
        ]
    return literal_table(
        scored.sparkSession,
        [
            (term, weight, row_count, disrupted_count)
            for term, weight in zip(["intercept", *signals], weights)
        ],
        "term STRING, weight DOUBLE, training_rows BIGINT, disrupted_rows BIGINT",
    )

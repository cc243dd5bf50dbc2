"""Column expressions for predicted probabilities.

Bin edges and thresholds are intentionally compared as doubles: 3 * 0.1 is slightly above 0.3, and
|0.6 - 0.5| is slightly below 0.1. This matches how NumPy and pandas bin such scores.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum distance from 0.5 for each confidence band.
HIGH_CONFIDENCE_MARGIN = 0.2
MEDIUM_CONFIDENCE_MARGIN = 0.1


def confidence_band(probability: Column) -> Column:
    margin = F.abs(probability - 0.5)
    return (
        F.when(margin >= HIGH_CONFIDENCE_MARGIN, "high")
        .when(margin >= MEDIUM_CONFIDENCE_MARGIN, "medium")
        .otherwise("low")
    )


def equal_width_bin(
    probability: Column, num_bins: int, *, right_closed: bool
) -> Column:
    """Return the 1-based bin index. A score on an edge goes to the lower bin if `right_closed`."""
    edges = [i * (1 / num_bins) for i in range(1, num_bins)]
    edge_checks = (
        probability > edge if right_closed else probability >= edge for edge in edges
    )
    return sum((check.cast("int") for check in edge_checks), F.lit(1))


def sigmoid(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def clip(probability: Column) -> Column:
    """Clip a probability to at least one machine epsilon away from 0 and 1."""
    epsilon = 2.0**-52
    return F.least(F.greatest(probability, F.lit(epsilon)), F.lit(1 - epsilon))

"""Closed-form elastic-net line for one feature.

With a single standardised feature the elastic-net least-squares problem solved
by Spark ML's ``LinearRegression`` (standardization on, penalty ``reg``, mixing
``alpha``) has an exact solution: a soft-threshold of the standardised
covariance.  Expressed over mergeable moments (mean, population standard
deviation, population covariance) it runs as one partial/final aggregate per
series instead of one iterative fit per series.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regioncast.schemas import ELASTIC_NET_PARAM, REG_PARAM


def moment_aggregates(x: Column, y: Column) -> list[Column]:
    """Aggregates that feed :func:`slope_intercept`; all merge map-side."""
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        F.stddev_pop(x).alias("sd_x"),
        F.stddev_pop(y).alias("sd_y"),
        F.covar_pop(x, y).alias("cov_xy"),
        # Merged deviations of equal values need not come out as exactly 0, equal extremes do.
        ((F.min(x) == F.max(x)) | (F.min(y) == F.max(y))).alias("constant"),
    ]


def slope_intercept(
    mean_x: Column,
    mean_y: Column,
    sd_x: Column,
    sd_y: Column,
    cov_xy: Column,
    constant: Column,
    reg: float = REG_PARAM,
    alpha: float = ELASTIC_NET_PARAM,
) -> tuple[Column, Column]:
    """Slope and intercept of the elastic-net line from the series moments.

    A degenerate series (constant x or constant y) gets slope 0 and the mean of
    y as intercept; a zero slope is always +0.0.
    """
    # Rounded so that 0.3 and 0.8 give exactly 0.24 and 0.06, free of binary noise.
    l1 = round(reg * alpha, 12)
    l2 = round(reg * (1.0 - alpha), 12)
    degenerate = constant | (sd_x == 0) | (sd_y == 0)
    z = F.when(~degenerate, cov_xy / sd_x)
    shrunk = F.greatest(F.abs(z) - F.lit(l1), F.lit(0.0))
    raw = F.signum(z) * shrunk / (sd_x * (F.lit(1.0) + F.lit(l2) / sd_y))
    slope = F.when(degenerate | (shrunk == 0), F.lit(0.0)).otherwise(raw)
    intercept = mean_y - slope * mean_x
    return slope, intercept

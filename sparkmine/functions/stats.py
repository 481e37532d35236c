"""Closed-form statistics expressed as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smallest relative variance treated as non-zero when a variance is computed from raw sums.
ZERO_VARIANCE_TOLERANCE = 1e-12
# Coefficients and unexplained shares below this are 0 but for rounding.
ROUNDING = 1e-9


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b) via Apache Commons Math, which ships with Spark. NULL in, NULL out."""
    return F.try_reflect(F.lit("org.apache.commons.math3.special.Beta"),
                         F.lit("regularizedBeta"), x.cast("double"), a.cast("double"),
                         b.cast("double")).cast("double")


def t_tail_one_sided(t: Column, dof: Column) -> Column:
    """One-sided Student-t tail in the direction of t: P(T >= |t|).

    Computed directly as 0.5 * I(dof / (dof + t^2); dof / 2, 1/2), so large t does not round
    to 0 the way 1 - cdf does. An infinite t gives 0.
    """
    x = F.when(F.isnan(t) | (F.abs(t) == F.lit(float("inf"))), F.lit(0.0)).otherwise(
        dof / (dof + t * t))
    return F.lit(0.5) * regularized_beta(x, dof / F.lit(2.0), F.lit(0.5))


def t_from_r2(beta: Column, r2: Column, dof: Column) -> Column:
    """t = beta * sqrt(dof / (1 - R2)). When R2 is 1 but for rounding, t is infinite with the sign
    of beta, and NULL when beta is 0."""
    resid = F.lit(1.0) - r2
    inf = F.when(beta < 0, F.lit(float("-inf"))).when(beta > 0, F.lit(float("inf")))
    return F.when(resid < ROUNDING, inf).otherwise(beta * F.sqrt(dof / resid))

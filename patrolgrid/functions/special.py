"""Special functions as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digamma(x) -> Column:
    """Digamma for positive arguments: shift up by six with psi(x) = psi(x+1) - 1/x,
    then the asymptotic series, accurate to about 1e-12 there."""
    x = F.col(x) if isinstance(x, str) else x
    x = x.cast("double")
    shift = sum((F.lit(1.0) / (x + F.lit(float(j))) for j in range(6)), F.lit(0.0))
    y = x + F.lit(6.0)
    y2 = y * y
    series = (
        F.log(y) - F.lit(0.5) / y - F.lit(1.0 / 12.0) / y2 + F.lit(1.0 / 120.0) / (y2 * y2)
        - F.lit(1.0 / 252.0) / (y2 * y2 * y2) + F.lit(1.0 / 240.0) / (y2 * y2 * y2 * y2)
    )
    return series - shift


def digamma_value(x: float) -> float:
    """The same computation on a Python float."""
    import math

    shift = sum(1.0 / (x + j) for j in range(6))
    y = x + 6.0
    y2 = y * y
    return (math.log(y) - 0.5 / y - 1 / 12 / y2 + 1 / 120 / y2**2 - 1 / 252 / y2**3 + 1 / 240 / y2**4) - shift

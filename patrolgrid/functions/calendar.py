"""Calendar features of an event time."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_monday0(ts) -> Column:
    """Day of week with Monday = 0 and Sunday = 6; NULL stays NULL."""
    return F.weekday(_col(ts))


def season(ts) -> Column:
    """December-February Winter, March-May Spring, June-August Summer, else Autumn."""
    m = F.month(_col(ts))
    return (
        F.when(m.isin(12, 1, 2), "Winter")
        .when(m.isin(3, 4, 5), "Spring")
        .when(m.isin(6, 7, 8), "Summer")
        .when(m.isNotNull(), "Autumn")
    )


def day_part(ts) -> Column:
    """Hours 0-5 Early Morning, 6-11 Morning, 12-17 Afternoon, else Night."""
    h = F.hour(_col(ts))
    return (
        F.when(h < 6, "Early Morning")
        .when(h < 12, "Morning")
        .when(h < 18, "Afternoon")
        .when(h.isNotNull(), "Night")
    )


def cyclic_weekday_sin(weekday_col) -> Column:
    """``sin(2*pi*k/7)`` with ``k = (weekday + 1) mod 7 + 1`` for a Monday-0 weekday.

    ``k`` is Spark's ``dayofweek`` numbering (Sunday 1 ... Saturday 7). Adding 0.0
    clears a negative zero.
    """
    k = F.pmod(_col(weekday_col) + 1, F.lit(7)) + 1
    return F.sin(F.lit(2.0 * math.pi) * k / F.lit(7.0)) + F.lit(0.0)

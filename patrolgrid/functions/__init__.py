"""Column expressions: every function here returns a ``Column`` that runs in the JVM."""

from patrolgrid.functions.calendar import cyclic_weekday_sin, day_part, season, weekday_monday0
from patrolgrid.functions.geo import utm_easting_northing
from patrolgrid.functions.parsing import (
    coerce_double,
    month_start,
    parse_event_time,
    parse_flag,
    utc_date,
    utc_instant,
)

__all__ = [
    "coerce_double",
    "cyclic_weekday_sin",
    "day_part",
    "month_start",
    "parse_event_time",
    "parse_flag",
    "season",
    "utc_date",
    "utc_instant",
    "utm_easting_northing",
    "weekday_monday0",
]

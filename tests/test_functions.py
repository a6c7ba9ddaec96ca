"""Column functions on hand-made edge rows."""

import math

from pyspark.sql import functions as F

from patrolgrid.functions import (
    coerce_double,
    cyclic_weekday_sin,
    day_part,
    parse_event_time,
    parse_flag,
    season,
    utm_easting_northing,
)
from patrolgrid.functions.special import digamma, digamma_value


def test_parse_flag(spark):
    df = spark.createDataFrame([("TRUE",), ("yes",), ("1",), (None,), ("false",), ("True",)], "v string")
    assert [r[0] for r in df.select(parse_flag("v")).collect()] == [True, False, False, False, False, True]


def test_coerce_double_bad_text_is_null(spark):
    df = spark.createDataFrame([("abc",), ("NaN",), ("",), ("12.5",), ("0",)], "v string")
    assert [r[0] for r in df.select(coerce_double("v")).collect()] == [None, None, None, 12.5, 0.0]


def test_event_time_both_forms(spark):
    df = spark.createDataFrame([("2024-01-05T21:00:00.000",), ("2024-01-05 21:00:00",), (None,), ("junk",)], "v string")
    out = [r[0] for r in df.select(parse_event_time("v")).collect()]
    assert out[0] == out[1] and out[0].hour == 21 and out[2] is None and out[3] is None


def test_season_and_day_part(spark):
    months = spark.createDataFrame(
        [(f"2024-{m:02d}-10 {h:02d}:30:00",) for m, h in ((2, 5), (3, 6), (11, 17), (12, 18))], "v string"
    ).select(parse_event_time("v").alias("t"))
    got = [(r[0], r[1]) for r in months.select(season("t"), day_part("t")).collect()]
    assert got == [("Winter", "Early Morning"), ("Spring", "Morning"), ("Autumn", "Afternoon"), ("Winter", "Night")]
    assert spark.range(1).select(season(F.lit(None).cast("timestamp_ntz"))).first()[0] is None


def test_cyclic_sunday_saturday(spark):
    # Monday-0 weekdays: Sunday is 6, Saturday is 5
    df = spark.createDataFrame([(6,), (5,)], "d int")
    s = [r[0] for r in df.select(cyclic_weekday_sin("d")).collect()]
    assert abs(s[0] - 0.781831) < 1e-6 and abs(s[1]) < 1e-12


def test_utm_central_meridian_origin(spark):
    e, n = utm_easting_northing(F.lit(-87.0), F.lit(0.0))
    r = spark.range(1).select(e, n).first()
    assert abs(r[0] - 500000.0) < 1e-6 and abs(r[1]) < 1e-6


def _utm_redfearn(lon, lat, lon0=-87.0):
    # Independent check: the classic series in powers of the longitude difference
    a, f, k0 = 6378137.0, 1 / 298.257223563, 0.9996
    e2 = f * (2 - f)
    ep2 = e2 / (1 - e2)
    phi, lam = math.radians(lat), math.radians(lon - lon0)
    n_ = a / math.sqrt(1 - e2 * math.sin(phi) ** 2)
    t = math.tan(phi) ** 2
    c = ep2 * math.cos(phi) ** 2
    aa = lam * math.cos(phi)
    m = a * ((1 - e2 / 4 - 3 * e2**2 / 64 - 5 * e2**3 / 256) * phi
             - (3 * e2 / 8 + 3 * e2**2 / 32 + 45 * e2**3 / 1024) * math.sin(2 * phi)
             + (15 * e2**2 / 256 + 45 * e2**3 / 1024) * math.sin(4 * phi)
             - (35 * e2**3 / 3072) * math.sin(6 * phi))
    x = k0 * n_ * (aa + (1 - t + c) * aa**3 / 6 + (5 - 18 * t + t * t + 72 * c - 58 * ep2) * aa**5 / 120) + 500000
    y = k0 * (m + n_ * math.tan(phi) * (aa * aa / 2 + (5 - t + 9 * c + 4 * c * c) * aa**4 / 24
                                      + (61 - 58 * t + t * t + 600 * c - 330 * ep2) * aa**6 / 720))
    return x, y


def test_utm_matches_independent_series_near_meridian(spark):
    pts = [(-87.6298, 41.8781), (-87.9, 42.05), (-86.5, 41.6), (-88.2, 36.66)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    e, n = utm_easting_northing("lon", "lat")
    for (lon, lat), r in zip(pts, df.select(e, n).collect()):
        x, y = _utm_redfearn(lon, lat)
        assert abs(r[0] - x) < 0.01 and abs(r[1] - y) < 0.01


def test_utm_null_in_null_out(spark):
    df = spark.createDataFrame([(None, 41.0), (-87.0, None)], "lon double, lat double")
    e, n = utm_easting_northing("lon", "lat")
    assert all(r[0] is None and r[1] is None for r in df.select(e, n).collect())


def test_digamma_column_matches_python(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (7.5,), (1000.0,)], "x double")
    for r, x in zip(df.select(digamma("x")).collect(), (1.0, 2.0, 7.5, 1000.0)):
        assert abs(r[0] - digamma_value(x)) < 1e-12
    assert abs(digamma_value(1.0) + 0.5772156649015329) < 1e-9

"""WGS84 longitude/latitude to UTM as column expressions.

Transverse Mercator by Krueger's series in the third flattening, to sixth order
(Karney, "Transverse Mercator with an accuracy of a few nanometers", J. Geodesy
2011), which is accurate far below a millimetre within a zone and its margins.
Every operation is a built-in column function, so the projection runs inside
whole-stage code generation over the whole table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid: semi-major axis in metres and inverse flattening
WGS84_A = 6378137.0
WGS84_INV_F = 298.257223563
# UTM: scale on the central meridian, false easting and northing (north zones)
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING = 0.0


def utm_central_meridian(zone: int) -> float:
    return -183.0 + 6.0 * zone


def _series_constants(a: float, inv_f: float):
    f = 1.0 / inv_f
    n = f / (2.0 - f)
    e = math.sqrt(f * (2.0 - f))
    n2, n3, n4, n5, n6 = n**2, n**3, n**4, n**5, n**6
    rectifying = a / (1.0 + n) * (1.0 + n2 / 4.0 + n4 / 64.0 + n6 / 256.0)
    # Krueger alpha coefficients (Karney 2011, eq. 35)
    alpha = [
        n / 2 - 2 * n2 / 3 + 5 * n3 / 16 + 41 * n4 / 180 - 127 * n5 / 288 + 7891 * n6 / 37800,
        13 * n2 / 48 - 3 * n3 / 5 + 557 * n4 / 1440 + 281 * n5 / 630 - 1983433 * n6 / 1935360,
        61 * n3 / 240 - 103 * n4 / 140 + 15061 * n5 / 26880 + 167603 * n6 / 181440,
        49561 * n4 / 161280 - 179 * n5 / 168 + 6601661 * n6 / 7257600,
        34729 * n5 / 80640 - 3418889 * n6 / 1995840,
        212378941 * n6 / 319334400,
    ]
    return e, rectifying, alpha


def utm_easting_northing(lon, lat, zone: int = 16) -> tuple[Column, Column]:
    """(easting, northing) in metres of WGS84 degrees in a northern UTM zone.

    NULL in either input gives NULL in both outputs.
    """
    lon = F.col(lon) if isinstance(lon, str) else lon
    lat = F.col(lat) if isinstance(lat, str) else lat
    e, big_a, alpha = _series_constants(WGS84_A, WGS84_INV_F)
    phi = F.radians(lat)
    lam = F.radians(lon - F.lit(utm_central_meridian(zone)))
    sin_phi = F.sin(phi)
    # conformal latitude, as its tangent
    t = F.sinh(F.atanh(sin_phi) - F.lit(e) * F.atanh(F.lit(e) * sin_phi))
    cos_lam = F.cos(lam)
    xi_p = F.atan2(t, cos_lam)
    eta_p = F.asinh(F.sin(lam) / F.sqrt(t * t + cos_lam * cos_lam))
    xi = xi_p
    eta = eta_p
    for j, a_j in enumerate(alpha, start=1):
        xi = xi + F.lit(a_j) * F.sin(F.lit(2.0 * j) * xi_p) * F.cosh(F.lit(2.0 * j) * eta_p)
        eta = eta + F.lit(a_j) * F.cos(F.lit(2.0 * j) * xi_p) * F.sinh(F.lit(2.0 * j) * eta_p)
    easting = F.lit(UTM_FALSE_EASTING) + F.lit(UTM_K0 * big_a) * eta
    northing = F.lit(UTM_FALSE_NORTHING) + F.lit(UTM_K0 * big_a) * xi
    missing = lon.isNull() | lat.isNull()
    none = F.lit(None).cast("double")
    return (
        F.when(missing, none).otherwise(easting + F.lit(0.0)),
        F.when(missing, none).otherwise(northing + F.lit(0.0)),
    )


def with_utm(df, lon: str, lat: str, easting: str, northing: str, zone: int = 16):
    """Add UTM easting/northing columns, computing each intermediate term once.

    The series refers to the conformal latitude and longitude terms many times;
    staging them as columns keeps every generated expression small, so the
    projection stays inside whole-stage code generation.
    """
    e, big_a, alpha = _series_constants(WGS84_A, WGS84_INV_F)
    lon_c, lat_c = F.col(lon), F.col(lat)
    staged = df.withColumns({
        "_utm_lam": F.radians(lon_c - F.lit(utm_central_meridian(zone))),
        "_utm_sin_phi": F.sin(F.radians(lat_c)),
    }).withColumn(
        "_utm_t", F.sinh(F.atanh(F.col("_utm_sin_phi")) - F.lit(e) * F.atanh(F.lit(e) * F.col("_utm_sin_phi")))
    ).withColumn("_utm_cos_lam", F.cos(F.col("_utm_lam"))).withColumns({
        "_utm_xi": F.atan2(F.col("_utm_t"), F.col("_utm_cos_lam")),
        "_utm_eta": F.asinh(F.sin(F.col("_utm_lam")) / F.sqrt(F.col("_utm_t") ** 2 + F.col("_utm_cos_lam") ** 2)),
    })
    xi, eta = F.col("_utm_xi"), F.col("_utm_eta")
    for j, a_j in enumerate(alpha, start=1):
        xi = xi + F.lit(a_j) * F.sin(F.lit(2.0 * j) * F.col("_utm_xi")) * F.cosh(F.lit(2.0 * j) * F.col("_utm_eta"))
        eta = eta + F.lit(a_j) * F.cos(F.lit(2.0 * j) * F.col("_utm_xi")) * F.sinh(F.lit(2.0 * j) * F.col("_utm_eta"))
    missing = lon_c.isNull() | lat_c.isNull()
    none = F.lit(None).cast("double")
    out = staged.withColumns({
        easting: F.when(missing, none).otherwise(F.lit(UTM_FALSE_EASTING) + F.lit(UTM_K0 * big_a) * eta + F.lit(0.0)),
        northing: F.when(missing, none).otherwise(F.lit(UTM_FALSE_NORTHING) + F.lit(UTM_K0 * big_a) * xi + F.lit(0.0)),
    })
    return out.drop("_utm_lam", "_utm_sin_phi", "_utm_t", "_utm_cos_lam", "_utm_xi", "_utm_eta")

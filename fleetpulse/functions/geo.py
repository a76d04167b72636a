"""Leg distances between two positions given in degrees.

All three formulas are native column expressions and propagate nulls: a null
coordinate at either end gives a null distance.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius in km used by the great-circle distance.
GREAT_CIRCLE_RADIUS_KM = 6371.009

# Earth radius in km used by the spherical law of cosines in the SQL reports.
COSINE_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                    radius_km: float = GREAT_CIRCLE_RADIUS_KM) -> Column:
    """Great-circle distance by the atan2 (Vincenty sphere) form; exact 0 for equal points."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.cos(p2) * F.sin(dl)
    b = F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dl)
    y = F.sqrt(a * a + b * b)
    x = F.sin(p1) * F.sin(p2) + F.cos(p1) * F.cos(p2) * F.cos(dl)
    return F.atan2(y, x) * F.lit(radius_km)


def _clamped_acos(c: Column) -> Column:
    # Rounding can push the cosine just past +-1; clamp so the result is never NaN.
    # A null stays null (least/greatest would turn it into a bound).
    return F.acos(F.when(c > 1.0, F.lit(1.0)).when(c < -1.0, F.lit(-1.0)).otherwise(c))


def cosine_law_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                  radius_km: float = COSINE_RADIUS_KM) -> Column:
    """Spherical law of cosines with degrees converted to radians."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    c = F.sin(p1) * F.sin(p2) + F.cos(p1) * F.cos(p2) * F.cos(F.radians(lon1) - F.radians(lon2))
    return _clamped_acos(c) * F.lit(radius_km)


def legacy_cosine_law_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                         radius_km: float = COSINE_RADIUS_KM) -> Column:
    """The old reports' formula: degrees fed to sine and cosine as if they were radians."""
    c = F.sin(lat1) * F.sin(lat2) + F.cos(lat1) * F.cos(lat2) * F.cos(lon1 - lon2)
    return _clamped_acos(c) * F.lit(radius_km)


FORMULAS = {
    "great_circle": great_circle_km,
    "cosine": cosine_law_km,
    "legacy_cosine": legacy_cosine_law_km,
}

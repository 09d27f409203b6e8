"""Geographic expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcela.rules import DEFAULT_RULES, Rules


def in_box(lat: Column, lon: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Both coordinates inside the country bounding box (inclusive)."""
    return lat.between(rules.lat_low, rules.lat_high) & lon.between(rules.lon_low, rules.lon_high)


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                    radius_km: float = DEFAULT_RULES.earth_radius_km) -> Column:
    """Haversine distance on a sphere, in km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))

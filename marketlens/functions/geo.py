"""Geospatial distance expressions."""

EARTH_RADIUS_KM = 6371


def haversine_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> str:
    """Compute the great-circle distance in km between two points given in degrees; null if any coordinate is null."""
    half_chord_squared = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lng_b} - {lng_a}) / 2), 2)"
    )
    # For antipodal points, floating-point error can push the value just outside the domain of asin.
    clamped = f"least(1D, greatest(0D, {half_chord_squared}))"
    return (
        f"CASE WHEN {lat_a} + {lng_a} + {lat_b} + {lng_b} IS NOT NULL"
        f" THEN {2 * EARTH_RADIUS_KM} * asin(sqrt({clamped})) END"
    )

"""Geospatial column expressions. Latitudes and longitudes are in degrees."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


class BoundingBox(NamedTuple):
    """A map bounding box. It crosses the antimeridian when `west` is greater than `east`."""

    south: float
    west: float
    north: float
    east: float


WORLD_BOUNDS = BoundingBox(-90, -180, 90, 180)


def within_box(latitude: Column, longitude: Column, bbox: BoundingBox) -> Column:
    """Check whether the point is inside `bbox`, boundary included."""
    south, west, north, east = bbox
    if west <= east:
        return latitude.between(south, north) & longitude.between(west, east)
    return latitude.between(south, north) & ((longitude >= west) | (longitude <= east))


def is_valid_location(latitude: Column, longitude: Column) -> Column:
    """Check that the point is in range and not (0, 0), which geocoders return for no match."""
    return within_box(latitude, longitude, WORLD_BOUNDS) & (
        (latitude != 0) | (longitude != 0)
    )


def to_geojson_point(latitude: Column, longitude: Column) -> Column:
    """Return a GeoJSON point (longitude first), or null if either coordinate is null."""
    geometry = F.struct(
        F.lit("Point").alias("type"), F.array(longitude, latitude).alias("coordinates")
    )
    return F.when(latitude.isNotNull() & longitude.isNotNull(), geometry)


def distance_m(start: Column, end: Column) -> Column:
    """Return the haversine distance in metres between two `latitude`/`longitude` structs."""
    sin_half_dlat = F.sin(F.radians(end["latitude"] - start["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(end["longitude"] - start["longitude"]) / 2)
    cos_lat_product = F.cos(F.radians(start["latitude"])) * F.cos(
        F.radians(end["latitude"])
    )
    haversine = (
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )

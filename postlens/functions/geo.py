"""Coordinates to map points."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def geo_point(coordinates: Column) -> Column:
    """Turn a ``[longitude, latitude, ...]`` list into a nullable location struct.

    A null list gives null; a short list gives null members; values are taken
    as written, with no range check or swapping.
    """
    return F.when(
        coordinates.isNotNull(),
        F.struct(
            F.get(coordinates, 0).alias("longitude"),
            F.get(coordinates, 1).alias("latitude"),
        ),
    )


def has_point(location: Column) -> Column:
    """True when a location has both coordinates."""
    return F.coalesce(
        location.getField("longitude").isNotNull() & location.getField("latitude").isNotNull(),
        F.lit(False))


def grid_cell(coordinate: Column, cells_per_degree: int = 100) -> Column:
    """Grid cell index of a coordinate: floor(round(c * 1e6) / (1e6 / cells_per_degree)).

    Rounding to micro-degrees first (halves away from zero) keeps cells stable
    for values written with six decimals.
    """
    micro = F.round(coordinate * F.lit(1_000_000), 0)
    step = 1_000_000 // cells_per_degree
    return F.floor(micro / F.lit(step)).cast("long")

"""Geospatial helpers for the city's bounding box, grid cells and distances."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, floor, radians, sin, sqrt

EARTH_RADIUS_METRES = 6_371_000.0

# An address is identified by its exact coordinates.
ADDRESS_COLUMNS = ("latitude", "longitude")
CELL_COLUMNS = ("cell_row", "cell_col")
MAP_CELLS_PER_DEGREE = 200


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive latitude and longitude bounds, in degrees."""

    south: float
    north: float
    west: float
    east: float

    def contains(self, latitude: Column, longitude: Column) -> Column:
        """Check whether the point is inside the box. NaN is out of bounds."""
        return latitude.between(self.south, self.north) & longitude.between(
            self.west, self.east
        )


# Valid coordinate range for the city's requests.
CITY_BOUNDS = BoundingBox(south=40.4, north=41.2, west=-74.3, east=-73.4)


def has_valid_location() -> Column:
    """Check whether both coordinates are present and within the city bounds."""
    return CITY_BOUNDS.contains(col("latitude"), col("longitude"))


def grid_cell_columns(
    cells_per_degree: int = MAP_CELLS_PER_DEGREE,
) -> dict[str, Column]:
    """Return ``cell_row`` and ``cell_col`` expressions that bin coordinates into a lat/lon grid."""
    return {
        name: floor(col(coordinate_col) * cells_per_degree).try_cast("int")
        for name, coordinate_col in zip(CELL_COLUMNS, ADDRESS_COLUMNS)
    }


def haversine_metres(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    lon_scale = cos(radians(lat_a)) * cos(radians(lat_b))
    return 2 * EARTH_RADIUS_METRES * asin(sqrt(lat_term + lon_scale * lon_term))

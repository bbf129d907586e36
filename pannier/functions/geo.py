"""Positions and distances on a spherical Earth. Latitudes and longitudes are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt

EARTH_RADIUS_M = 6_371_000.0

# The geohash base32 alphabet, in ascending order.
GEOHASH_DIGITS = "0123456789bcdefghjkmnpqrstuvwxyz"


def is_valid_position(lat: Column, lon: Column) -> Column:
    """Check that both coordinates are in range. Never true for nulls, NaN or sentinel values such as 999."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the haversine distance in metres between two valid positions; exactly 0 if they are equal."""
    sin_half_dlat = sin(radians(lat2 - lat1) / 2)
    sin_half_dlon = sin(radians(lon2 - lon1) / 2)
    haversine = F.pow(sin_half_dlat, 2) + cos(radians(lat1)) * cos(
        radians(lat2)
    ) * F.pow(sin_half_dlon, 2)
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0))))


def cartesian_sql(lat: str, lon: str) -> str:
    """Return SQL for a position as an x, y, z struct in metres, avoiding special cases at the poles and antimeridian.

    The origin is a corner of the Earth's bounding box, so no coordinate is negative.
    """
    lat, lon = f"radians({lat})", f"radians({lon})"
    unit_vector = {
        "x": f"cos({lat}) * cos({lon})",
        "y": f"cos({lat}) * sin({lon})",
        "z": f"sin({lat})",
    }
    coordinates = (
        f"{EARTH_RADIUS_M}D * (1 + {component}) AS {axis}"
        for axis, component in unit_vector.items()
    )
    return f"struct({', '.join(coordinates)})"


def geohash_sql(lat: str, lon: str, length: int) -> str:
    """Return SQL for a position's geohash of ``length`` characters; null if the position is invalid."""
    num_bits = 5 * length
    axes = [(lon, 180, (num_bits + 1) // 2), (lat, 90, num_bits // 2)]

    def bit_sql(bit_index: int) -> str:
        degrees, limit, axis_bits = axes[bit_index % 2]
        return f"getbit({_grid_index_sql(degrees, limit, axis_bits)}, {axis_bits - 1 - bit_index // 2})"

    def char_sql(start_bit: int) -> str:
        digit = " + ".join(
            f"{16 >> offset} * {bit_sql(start_bit + offset)}" for offset in range(5)
        )
        return f"substr('{GEOHASH_DIGITS}', 1 + {digit}, 1)"

    return f"concat({', '.join(char_sql(bit_index) for bit_index in range(0, num_bits, 5))})"


def _grid_index_sql(degrees: str, limit: int, num_bits: int) -> str:
    # Scaling by a power of two is exact and the rest is integer arithmetic, so no value rounds across a cell boundary.
    num_cells = 2**num_bits
    index = f"least((floor({degrees} * {num_cells}D) + {limit * num_cells}L) div {2 * limit}, {num_cells - 1})"
    return f"if(abs({degrees}) <= {limit}, {index}, NULL)"

"""Spatial proximity search for works. Nearby works may indicate overlapping construction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    explode,
    floor,
    radians,
    regexp_extract,
    sequence,
    sin,
    sqrt,
    struct,
)

from fiberbooks.functions.text import remove_chars
from fiberbooks.operators.joins import many_to_many_join
from fiberbooks.sources.scratch import materialize

EARTH_RADIUS_M = 6_371_000.0
_COORDINATES_PATTERN = r"\A(-?[0-9]+(?:\.[0-9]+)?),(-?[0-9]+(?:\.[0-9]+)?)\z"
_AXES = ("x", "y", "z")


def parse_work_locations(descriptions: DataFrame) -> DataFrame:
    """Parse `geo` as `latitude,longitude` into Cartesian `x, y, z` in metres, dropping invalid coordinates."""
    geo_text = remove_chars("geo", " ")
    lat, lon = (
        regexp_extract(geo_text, _COORDINATES_PATTERN, group).try_cast("double")
        for group in (1, 2)
    )
    parsed_df = descriptions.select("card_id", lat.alias("lat"), lon.alias("lon"))
    lat_rad = radians("lat")
    lon_rad = radians("lon")
    return parsed_df.filter((F.abs("lat") <= 90) & (F.abs("lon") <= 180)).select(
        "card_id",
        (EARTH_RADIUS_M * cos(lat_rad) * cos(lon_rad)).alias("x"),
        (EARTH_RADIUS_M * cos(lat_rad) * sin(lon_rad)).alias("y"),
        (EARTH_RADIUS_M * sin(lat_rad)).alias("z"),
    )


def find_nearby_pairs(descriptions: DataFrame, radius_m: float = 500.0) -> DataFrame:
    """Return all pairs of works within a great-circle distance of `radius_m`, with the smaller `card_id` first.

    Points are indexed in a 3D grid, which has no discontinuity at the poles or the antimeridian. Each work is compared
    only with works in neighbouring cells, so the number of comparisons stays proportional to the pairs found.
    """
    points = materialize(parse_work_locations(descriptions))

    def cell_index(coordinate: Column) -> Column:
        return floor(coordinate / (2 * radius_m))

    join_keys = [f"cube_{axis}" for axis in _AXES]
    indexed_df = points.select(
        struct("*").alias("a"),
        *(cell_index(col(axis)).alias(f"cube_{axis}") for axis in _AXES),
    )
    probe_df = points.select(struct("*").alias("b"))
    for axis in _AXES:
        cell_range = sequence(
            cell_index(col(f"b.{axis}") - radius_m),
            cell_index(col(f"b.{axis}") + radius_m),
        )
        probe_df = probe_df.withColumn(f"cube_{axis}", explode(cell_range))
    dx, dy, dz = (col(f"a.{axis}") - col(f"b.{axis}") for axis in _AXES)
    distance = (
        2
        * EARTH_RADIUS_M
        * asin(sqrt(dx * dx + dy * dy + dz * dz) / (2 * EARTH_RADIUS_M))
    )
    return (
        many_to_many_join(indexed_df, probe_df, join_keys)
        .select("a.card_id", "b.card_id", distance)
        .toDF("card_id_a", "card_id_b", "distance_m")
        .filter((col("card_id_a") < col("card_id_b")) & (col("distance_m") <= radius_m))
    )

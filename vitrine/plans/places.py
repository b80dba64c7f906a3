"""The sellers nearest to every place, by a search in grids of cubes around the earth.

Places are points on a sphere of radius 1, cut into cubes whose sides double from level to level. A place's own cube with
at least as many sellers as wanted bounds how far away the nearest ones can be, so only the cubes within that distance are
searched. Dense areas use small cubes and empty ones large cubes, and the largest holds the whole earth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.plans.shopping import distance_km
from vitrine.plans.silver import with_clean_tables

NEAREST = 5
LEVELS = 18  # the smallest cubes have sides of about 100 metres
LARGEST, SHIFT = 4.0, 1.5  # all coordinates from -1 to 1 are in cube 0 of level 0
_AXES = ("_x", "_y", "_z")


def _side(level: Column) -> Column:
    return F.lit(LARGEST) / F.pow(F.lit(2.0), level)


def _cube(axis: Column, level: Column) -> Column:
    return F.floor((axis + SHIFT) / _side(level))


def _on_sphere(places: DataFrame) -> DataFrame:
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    return places.withColumns({
        "_x": F.cos(latitude) * F.cos(longitude), "_y": F.cos(latitude) * F.sin(longitude), "_z": F.sin(latitude),
    })


def _in_cubes(places: DataFrame) -> DataFrame:
    """Each place once per level, with its cube there."""
    levels = places.withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))))
    return levels.withColumns({f"_cube{axis}": _cube(F.col(axis), F.col("_level")) for axis in _AXES})


def nearest_sellers(geolocation_dim: DataFrame, sellers_dim: DataFrame, k: int = NEAREST) -> DataFrame:
    """``prefixo_cep, position, id_vendedor, distance_km``: the ``k`` sellers nearest to each postal prefix.

    Sellers are where their own prefix is; those whose prefix has no point are left out, as are prefixes without one. Equal
    distances go by the smaller seller id. Every prefix gets ``k`` sellers however far away they are, or all if there are
    fewer. Of the sellers of one prefix only ``k`` can be among the nearest, so both sides of the search are bounded by the
    number of prefixes.
    """
    points = geolocation_dim.select(
        "prefixo_cep", F.col("latitude").cast("double").alias("latitude"), F.col("longitude").cast("double").alias("longitude")
    ).where("latitude IS NOT NULL AND longitude IS NOT NULL")
    by_id = Window.partitionBy("prefixo_cep").orderBy("id_vendedor")
    first = sellers_dim.select("id_vendedor", F.col("prefixo_cep_vendedor").alias("prefixo_cep")).withColumn(
        "_rank", F.row_number().over(by_id)
    ).where(F.col("_rank") <= k)
    offered = _in_cubes(_on_sphere(first.join(points, "prefixo_cep"))).select(
        "id_vendedor", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lng"), "_level", *[f"_cube{a}" for a in _AXES]
    )
    cube = ["_level", *[f"_cube{axis}" for axis in _AXES]]
    enough = offered.groupBy(cube).agg(F.count(F.lit(1)).alias("_sellers")).where((F.col("_sellers") >= k) | (F.col("_level") == 0))
    places = _on_sphere(points)
    finest = _in_cubes(places).join(enough, cube).groupBy("prefixo_cep", "latitude", "longitude", *_AXES).agg(
        F.max("_level").alias("_found")
    )
    # No two points of a cube are further apart than its diagonal. At level 0 the one cube holds all.
    reach = F.when(F.col("_found") == 0, 0.0).otherwise(_side(F.col("_found")) * (3 ** 0.5 + 1e-6))
    searched = finest.withColumns({"_reach": reach, "_level": F.greatest(F.col("_found") - 1, F.lit(0))})
    for axis in _AXES:
        low, high = (_cube(F.col(axis) + sign * F.col("_reach"), F.col("_level")) for sign in (-1, 1))
        searched = searched.withColumn(f"_cube{axis}", F.explode(F.sequence(low, high)))
    distance = distance_km(*map(F.col, ("latitude", "longitude", "_lat", "_lng")))
    near = searched.join(offered, cube).select("prefixo_cep", "id_vendedor", distance.alias("distance_km"))
    position = F.row_number().over(Window.partitionBy("prefixo_cep").orderBy("distance_km", "id_vendedor"))
    return near.withColumn("position", position).where(F.col("position") <= k).select(
        "prefixo_cep", "position", "id_vendedor", "distance_km"
    )


NEAREST_SELLERS_SQL = with_clean_tables("vendedores", "geolocalizacao") + """
, points AS (SELECT prefixo_cep, radians(latitude) AS lat, radians(longitude) AS lng FROM geolocalizacao
             WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (
    SELECT p.prefixo_cep, id_vendedor,
           2 * 6371 * asin(sqrt(sin((s.lat - p.lat) / 2) ** 2 + cos(p.lat) * cos(s.lat) * sin((s.lng - p.lng) / 2) ** 2)) AS distance_km
    FROM points p, vendedores JOIN points s ON s.prefixo_cep = prefixo_cep_vendedor)
SELECT prefixo_cep, CAST(row_number() OVER (PARTITION BY prefixo_cep ORDER BY distance_km, id_vendedor) AS INTEGER) AS position,
       id_vendedor, distance_km
FROM pairs QUALIFY position <= 5
"""

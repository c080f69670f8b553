"""Each place's nearest other places on the sphere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

EARTH_RADIUS_M = 6_371_000.0
LEVELS = 20
NUMBER = r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))"


def _after(url: Column, mark: str, group: int = 1) -> Column:
    """The number right after the first `mark` in the url, or null."""
    pattern = rf"(?s)^(?:(?!{mark}).)*{mark}{NUMBER}" + (rf",{NUMBER}" if mark == "/@" else "")
    return F.regexp_extract(url, pattern, group).try_cast("double")


def url_position(url: Column) -> tuple[Column, Column]:
    """Latitude and longitude of a place url: its `!3d` and `!4d` values, or, if one is absent,
    the pair after `/@`."""
    lat, lon = _after(url, "!3d"), _after(url, "!4d")
    both = lat.isNotNull() & lon.isNotNull()
    return F.when(both, lat).otherwise(_after(url, "/@", 1)), F.when(both, lon).otherwise(_after(url, "/@", 2))


def _cell(level: Column, shift: Column | None = None) -> Column:
    """The cube that a point of the unit sphere lies in; each level halves the edge, which is
    just over 2 at level 0, so that all points share one cube there."""
    edge = F.pow(F.lit(2.0), 1 - level) * 1.000001
    at = [F.floor((F.col(axis) + 1) / edge) for axis in "xyz"]
    return F.struct(*[(a if shift is None else a + shift[i]).alias(n) for i, (a, n) in enumerate(zip(at, "ijk"))])


def nearest_places(restaurants: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest other places of each place, a place being a distinct url with a position.

    Returns url, rank, other_url and distance_m (great-circle, whole metres), ties by other_url.

    Positions lie in nested grids of cubes around the sphere, which know neither date line nor
    poles. The finest cube of a position that holds over k places shows how far k neighbours
    can be; cubes twice as wide then hold all of them among the next 27. Places at one position
    are searched for once, and of each position only the first k + 1 urls can matter.
    """
    lat, lon = url_position(F.col("url"))
    places = restaurants.select("url").distinct().select("url", lat.alias("lat"), lon.alias("lon"))
    places = materialize(places.where("lat between -90 and 90 and lon between -180 and 180").select(
        "url", (F.cos(F.radians("lat")) * F.cos(F.radians("lon"))).alias("x"),
        (F.cos(F.radians("lat")) * F.sin(F.radians("lon"))).alias("y"), F.sin(F.radians("lat")).alias("z")))
    first = Window.partitionBy("x", "y", "z").orderBy("url")
    listed = places.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= k + 1).groupBy("x", "y", "z").agg(
        F.sort_array(F.collect_list("url")).alias("urls"))
    sized = materialize(listed.join(places.groupBy("x", "y", "z").count(), ["x", "y", "z"]).withColumn("at", F.monotonically_increasing_id()))

    level = F.explode(F.sequence(F.lit(0), F.lit(LEVELS)))
    nested = sized.select("at", "x", "y", "z", "count", level.alias("level")).withColumn("cell", _cell(F.col("level")))
    filled = nested.groupBy("level", "cell").agg(F.sum("count").alias("places")).where((F.col("places") > k) | (F.col("level") == 0))
    wide = nested.join(filled, ["level", "cell"]).groupBy("at", "x", "y", "z").agg(F.greatest(F.max("level") - 1, F.lit(0)).alias("level"))
    wide = materialize(wide)
    steps = F.array(*[F.array(*map(F.lit, (i, j, m))) for i in (-1, 0, 1) for j in (-1, 0, 1) for m in (-1, 0, 1)])
    asked = wide.select("at", "x", "y", "z", "level", F.explode(steps).alias("step")).select(
        "at", *[F.col(a).alias(f"{a}0") for a in "xyz"], "level", _cell(F.col("level"), F.col("step")).alias("cell"))
    searched = nested.join(wide.select("level").distinct(), "level", "left_semi").select("level", "cell", "x", "y", "z", F.col("at").alias("other"))
    apart = F.sqrt(sum((F.col(a) - F.col(f"{a}0")) ** 2 for a in "xyz"))
    along = F.sqrt(sum((F.col(a) + F.col(f"{a}0")) ** 2 for a in "xyz"))
    pairs = asked.join(searched, ["level", "cell"]).select("at", "other", F.round(2 * EARTH_RADIUS_M * F.atan2(apart, along)).cast("long").alias("distance_m"))

    order = Window.partitionBy("at").orderBy("distance_m", "other_url")
    near = (pairs.join(sized.select(F.col("at").alias("other"), "urls"), "other").select("at", "distance_m", F.explode("urls").alias("other_url"))
            .withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k + 1).groupBy("at")
            .agg(F.sort_array(F.collect_list(F.struct("distance_m", "other_url"))).alias("near")))
    found = places.join(sized.select("x", "y", "z", "at"), ["x", "y", "z"]).join(near, "at")
    others = F.slice(F.filter("near", lambda n: n["other_url"] != F.col("url")), 1, k)
    return found.select("url", F.posexplode(others).alias("rank", "n")).select(
        "url", (F.col("rank") + 1).cast("int").alias("rank"), "n.other_url", "n.distance_m")

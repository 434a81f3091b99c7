"""Joins on order and distance, expressed as equi-joins so that Spark can shuffle them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gristmill.operators.order import with_positions

#: Rows of one side that meet in a group of the join before it is split.
GROUP_BITS = 12


def _numbered(df: DataFrame, measure: str, name: str) -> DataFrame:
    """Add the place of each row's value among the different values of ``measure``."""
    places = with_positions(df.select(measure).distinct(), [F.col(measure).asc()], name)
    return df.join(places, measure)


def join_opposed(df: DataFrame, key: str, more: str, less: str) -> DataFrame:
    """Pairs (a, b) of rows where a has more of one measure and less of the other.

    Returns ``<key>_a, <key>_b`` and both measures of either row, suffixed
    alike.  Rows where a measure is NULL are in no pair.

    Both measures are replaced by whole-number ranks.  Of two different
    numbers, the larger has a 1 and the smaller a 0 at the highest binary digit
    where they differ, and they agree above it.  So a row is sent to a group
    for each digit that may be the one, and each pair meets in exactly one
    group: no pair is made that does not belong in the result.  Groups of high
    digits are large; the rows of their first side are dealt over several.
    """
    known = df.select(key, more, less).filter(F.col(more).isNotNull() & F.col(less).isNotNull())
    ranked = _numbered(_numbered(known.checkpoint(eager=True), more, "_more"), less, "_less").checkpoint(eager=True)
    bits = max(1, ranked.count().bit_length())

    def groups(rank: str, digit: int) -> Column:
        """Digits of ``rank`` that equal ``digit``, each with the number above it."""
        return F.array_compact(F.array(*[
            F.when(F.shiftright(rank, k).bitwiseAND(F.lit(1)) == digit, F.struct(F.lit(k).alias("k"), F.shiftright(rank, k + 1).alias("above")))
            for k in range(bits)]))

    def side(suffix: str, digit: int) -> DataFrame:
        rows = ranked.select(*[F.col(c).alias(f"{c}_{suffix}") for c in (key, more, less)], "_less", F.explode(groups("_more", digit)).alias("_m"))
        return rows.withColumn("_l", F.explode(groups("_less", 1 - digit))).drop("_less")

    parts = F.pow(F.lit(2), F.greatest(F.least("_m.k", "_l.k") - GROUP_BITS, F.lit(0))).cast("long")
    a = side("a", 1).withColumn("_part", F.pmod(F.xxhash64(f"{key}_a"), parts))
    b = side("b", 0).withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    return a.join(b, ["_m", "_l", "_part"]).select(*[f"{c}_{s}" for c in (key, more, less) for s in "ab"])


#: Degrees of the largest cells, and how many times smaller the next ones are.
WORLD, FINER = 512.0, 4
#: Places that a smallest cell holds at most.
CELL_PLACES = 16


def _cell(lat: Column | str, lon: Column | str, size: float) -> list[Column]:
    return [F.floor(F.col(c) / F.lit(size)).alias(n) for c, n in ((lat, "_i"), (lon, "_j"))]


def join_nearest(points: DataFrame, places: DataFrame, cell_places: int = CELL_PLACES) -> DataFrame:
    """Nearest place to each point by planar distance in degrees, ties by
    city, then lat, then lon.

    ``points`` has ``(id, point_lat, point_lon)``; ``places`` has ``(city, lat, lon)``.
    The map is cut into cells, and these into smaller ones, until none holds
    more than ``cell_places`` different locations.  A point goes down from large
    to small cells and follows only those that can hold its nearest place: the
    near side of their places must not be farther than the far side of another
    cell's.  So it meets a few places however dense they stand or far they are.
    Without places no point has a row, nor has a point without coordinates.
    """
    spots = places.groupBy("lat", "lon").agg(F.min("city").alias("city")).checkpoint(eager=True)
    here = ["point_lat", "point_lon"]
    reach = points.select(*here).dropna().distinct()
    # The four largest cells meet at latitude and longitude 0.
    reach = reach.select("*", F.inline(F.array(*[F.struct(F.lit(i).cast("long").alias("_i"), F.lit(j).cast("long").alias("_j")) for i in (-1, 0) for j in (-1, 0)])))
    size = WORLD
    while (spots.groupBy(*_cell("lat", "lon", size)).count().agg(F.max("count")).first()[0] or 0) > cell_places:
        size /= FINER
        cells = spots.groupBy(*_cell("lat", "lon", size)).agg(
            *[f(c).alias(f"_{n}_{c}") for c in ("lat", "lon") for f, n in ((F.min, "from"), (F.max, "to"))])
        inner = cells.select(F.col("_i").alias("_ci"), F.col("_j").alias("_cj"), *[c for c in cells.columns if c[1:] not in "ij"],
                             F.floor(F.col("_i") / FINER).alias("_i"), F.floor(F.col("_j") / FINER).alias("_j"))
        below, above = ([F.col(f"_{n}_{c}") - F.col(f"point_{c}") for c in ("lat", "lon")] for n in ("from", "to"))
        least = F.hypot(*[F.greatest(b, -a, F.lit(0.0)) for b, a in zip(below, above)])
        most = F.hypot(*[F.greatest(F.abs(b), F.abs(a)) for b, a in zip(below, above)])
        met = reach.join(inner, ["_i", "_j"]).select(*here, F.col("_ci").alias("_i"), F.col("_cj").alias("_j"), least.alias("_least"), most.alias("_most"))
        # A hair's breadth more, as distances are rounded.
        reach = (met.withColumn("_most", F.min("_most").over(Window.partitionBy(*here)))
                 .filter(F.col("_least") <= F.col("_most") * (1 + 1e-12)).select(*here, "_i", "_j"))
    distance = F.sqrt(F.pow(F.col("point_lat") - F.col("lat"), 2) + F.pow(F.col("point_lon") - F.col("lon"), 2))
    best = (reach.join(spots.select("*", *_cell("lat", "lon", size)), ["_i", "_j"])
            .groupBy(*here).agg(F.min(F.struct(distance.alias("distance"), "city", "lat", "lon")).alias("_m")))
    return points.join(best, here).select("id", "_m.city", "_m.lat", "_m.lon", "_m.distance")

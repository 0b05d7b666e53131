"""Distances between incidents: which are followed by others nearby, and how far stations are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.values import as_col, finite_double
from blotter.operators.windows import SECOND_US, floor_div, running_count
from blotter.session import stage

EARTH_KM = 6371.0088
DAY_US = 86_400 * SECOND_US
# Periods that are searched together for what follows in a crowded place.
STRETCH = 8
# Stations that every incident is compared with, at most.
MAX_STATIONS = 10_000


def located(df: DataFrame) -> DataFrame:
    """Rows whose Latitude and Longitude are numbers on the globe, added as ``lat`` and ``lon``."""
    return df.withColumn("lat", finite_double("Latitude")).withColumn("lon", finite_double("Longitude")) \
             .filter(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))


def distance_km(lat: Column | str, lon: Column | str, other_lat: Column | str, other_lon: Column | str) -> Column:
    """Great-circle distance of two places in degrees."""
    a, b = F.radians(as_col(lat)), F.radians(as_col(other_lat))
    half = F.sin((b - a) / 2) ** 2 + F.cos(a) * F.cos(b) * F.sin(F.radians(as_col(other_lon) - as_col(lon)) / 2) ** 2
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _axes() -> dict[str, Column]:
    """A place in kilometres from the earth's centre, where no line is nearer than the surface's."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return {"_x": EARTH_KM * F.cos(lat) * F.cos(lon), "_y": EARTH_KM * F.cos(lat) * F.sin(lon),
            "_z": EARTH_KM * F.sin(lat)}


def followed_nearby(incidents: DataFrame, radius_km: float, period_us: int) -> DataFrame:
    """Whether another incident of the same kind follows each one within a radius and a period.

    ``incidents`` has ``kind`` (NULL is a kind), ``id``, ``_us``, ``lat`` and ``lon``. Equal rows
    come back as one, with their number ``n`` and ``followed``.

    Space is cut into cubes so small that all that happens in one is within the radius. There it is
    enough to look at the next incident in time, so a crowded place costs no more than its rows, and
    stretches of periods split it further. What nothing in its own cube follows is then compared with
    the other cubes that the radius reaches. Cubes and places in kilometres are worked out where they
    are needed, which is cheaper than to store and move them.
    """
    kind = F.coalesce(F.concat(F.lit("="), "kind"), F.lit("")).alias("_kind")
    cube = radius_km / 1.7321  # its diagonal, the root of 3, is within the radius
    rows = incidents.groupBy("kind", "id", "_us", "lat", "lon").agg(F.count("*").alias("n"))
    rows = stage(rows, "places")
    small = {f"_small{a}": F.floor(c / cube) for a, c in _axes().items()}
    here = ["_kind", *small]

    # Each instant of a cube with its first and last id; a stretch also sees the period behind it.
    instants = rows.groupBy(kind, *[c.alias(n) for n, c in small.items()], "_us").agg(
        F.min("id").alias("_low"), F.max("id").alias("_high"))
    stretch = floor_div("_us", STRETCH * period_us)
    instants = instants.withColumn("_before", F.col("_us") - period_us).withColumn(
        "_seen", F.explode(F.sequence(floor_div("_before", STRETCH * period_us), stretch)))
    order = Window.partitionBy(*here, "_seen").orderBy("_us")
    backwards = Window.partitionBy(*here, "_seen").orderBy(F.desc("_us")).rowsBetween(Window.unboundedPreceding, -1)
    same = (F.col("_low") == F.col("_high")) & (F.lag("_low").over(order) == F.col("_low")) \
        & (F.lag("_high").over(order) == F.col("_low"))
    # The next instant may hold only the same incident again, and so may those behind it.
    marked = instants.withColumn("_same", F.coalesce(same, F.lit(False))) \
        .withColumn("_other", F.min(F.when(~F.col("_same"), F.col("_us"))).over(backwards))
    following = marked.select(*here, "_us", "_seen", *[
        F.lead(c).over(order).alias(f"{c}_next") for c in ("_us", "_low", "_high", "_other")]) \
        .filter(F.col("_seen") == stretch).drop("_seen")
    alone = (F.col("_low_next") == F.col("id")) & (F.col("_high_next") == F.col("id"))
    soon = F.when(alone, F.col("_other_next")).otherwise(F.col("_us_next")) <= F.col("_us") + period_us
    checked = stage(rows.select("*", kind).withColumns(small).join(following, [*here, "_us"]).select(
        *rows.columns, F.coalesce(soon, F.lit(False)).alias("followed")), "followed-here")

    # Around the others: cubes four times as wide as the radius, of which it mostly reaches two to four.
    wide, period = 4 * radius_km, floor_div("_us", period_us)
    others = checked.select(kind, F.col("id").alias("_id"), F.col("_us").alias("_at"), F.col("lat").alias("_lat"),
                            F.col("lon").alias("_lon"), period.alias("_p"),
                            *[F.floor(c / wide).alias(f"_wide{a}") for a, c in _axes().items()])
    open_rows = checked.filter("not followed").select(
        kind, "id", "_us", "lat", "lon", F.explode(F.array(period, period + 1)).alias("_p"))
    for a, c in _axes().items():
        open_rows = open_rows.withColumn(f"_wide{a}", F.explode(F.sequence(
            F.floor((c - radius_km) / wide), F.floor((c + radius_km) / wide))))
    left, right = open_rows.alias("l"), others.alias("r")
    equal = [F.col(f"l.{c}") == F.col(f"r.{c}") for c in ("_kind", "_p", "_wide_x", "_wide_y", "_wide_z")]
    near = left.join(right, [*equal, F.col("_at") > F.col("_us"), F.col("_at") <= F.col("_us") + period_us,
                             F.col("_id") != F.col("id"), distance_km("lat", "lon", "_lat", "_lon") <= radius_km],
                     "left_semi").select("_kind", "id", "_us", "lat", "lon").distinct().withColumn("_found", F.lit(True))
    return checked.select("*", kind).join(near, ["_kind", "id", "_us", "lat", "lon"], "left").select(
        "kind", "id", "_us", "lat", "lon", "n", (F.col("followed") | F.coalesce("_found", F.lit(False))).alias("followed"))


def station_distances(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station how far its district's incidents lie from it, and whose nearest it is.

    ``incidents`` has ``district``, ``lat`` and ``lon``; ``stations`` has ``district``, once each,
    ``district_name``, ``lat`` and ``lon``. Every incident is compared with every station, so there
    can't be more than MAX_STATIONS. The median comes from the places of the incidents in the order of
    their distances, so no district has to fit into one task.
    """
    known = stations.select("district", "lat", "lon").limit(MAX_STATIONS + 1).collect()
    if len(known) > MAX_STATIONS:
        raise ValueError(f"more than {MAX_STATIONS} stations")
    places = F.array(*[F.struct(F.lit(s.district).alias("district"), F.lit(s.lat).alias("lat"),
                                F.lit(s.lon).alias("lon")) for s in known]) \
        .cast("array<struct<district: int, lat: double, lon: double>>")  # without stations it has no type
    rows = incidents.withColumn("_km", F.transform(places, lambda s: F.struct(
        distance_km("lat", "lon", s.lat, s.lon).alias("km"), s.district.alias("district")))) \
        .withColumn("_nearest", F.array_min("_km")) \
        .withColumn("km", F.get(F.filter("_km", lambda s: s.district == F.col("district")), 0)["km"])
    rows = stage(rows.select("district", "km", F.col("_nearest.km").alias("_least"),
                             F.col("_nearest.district").alias("_of")), "station-distances")
    own = rows.filter("km is not null")
    totals = own.groupBy("district").agg(F.count("*").alias("incidents"),
                                         F.count_if(F.col("_least") < F.col("km")).alias("nearer_elsewhere"))
    placed = running_count(own.select(F.col("district").cast("string").alias("_key"), "km"), "_key", "km", [], "_place")
    sized = placed.join(totals.select(F.col("district").cast("string").alias("_key"), "incidents"), "_key")
    medians = sized.filter(F.abs(2 * F.col("_place") - F.col("incidents") - 1) <= 1) \
        .groupBy(F.col("_key").cast("int").alias("district")).agg(F.avg("km").alias("median_km"))
    nearest = rows.groupBy(F.col("_of").alias("district")).agg(F.count("*").alias("nearest_incidents"))
    joined = stations.select("district", "district_name")
    for part in (totals, medians, nearest):
        joined = joined.join(part, "district", "left")
    return joined.select("district", "district_name", *[
        c if c == "median_km" else F.coalesce(c, F.lit(0)).cast("long").alias(c)
        for c in ("incidents", "median_km", "nearer_elsewhere", "nearest_incidents")])


def cell_significance(points: DataFrame, cells_per_degree: int) -> DataFrame:
    """Getis-Ord Gi* for the cells of a grid over points with ``lat`` and ``lon``.

    Only cells with points exist. ``z_score`` compares the points in a cell and the up to eight cells
    around it with what chance would put there; it is NULL where nothing can be compared, as in a
    grid of one cell. Each cell hands its count to its neighbours, so the cost is nine small rows a
    cell, however crowded it is.
    """
    cell = [F.floor(F.col(c) * cells_per_degree).cast("int").alias(name)
            for c, name in (("lat", "cell_row"), ("lon", "cell_col"))]
    counts = stage(points.groupBy(*cell).agg(F.count("*").alias("crime_count")), "cell-counts")
    cells, mean, deviation = counts.agg(F.count("*"), F.avg("crime_count"), F.stddev_pop("crime_count")).first()
    steps = F.array(*[F.struct(F.lit(r).alias("r"), F.lit(c).alias("c")) for r in (-1, 0, 1) for c in (-1, 0, 1)])
    near = counts.withColumn("step", F.explode(steps)).groupBy(
        (F.col("cell_row") + F.col("step.r")).alias("cell_row"), (F.col("cell_col") + F.col("step.c")).alias("cell_col")) \
        .agg(F.max(F.when((F.col("step.r") == 0) & (F.col("step.c") == 0), F.col("crime_count"))).alias("crime_count"),
             F.sum("crime_count").alias("nearby_count"), F.count("*").alias("w")).filter("crime_count IS NOT NULL")
    w = F.col("w")
    spread = F.lit(deviation or 0.0) * F.sqrt(F.try_divide(w * cells - w * w, F.lit(cells - 1)))
    return near.withColumn("z_score", F.try_divide(F.col("nearby_count") - w * F.lit(mean or 0.0), spread)).drop("w")

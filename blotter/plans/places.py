"""Jobs over places: incidents that others follow nearby, and the distances to police stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.times import parse_time
from blotter.functions.values import district_int, percent
from blotter.operators.space import (DAY_US, EARTH_KM, cell_significance, followed_nearby, located,
                                     station_distances)
from blotter.sources.tables import read_table

RADIUS_KM, PERIOD_DAYS = 0.2, 14


def near_repeat_rates(spark: SparkSession, base: str) -> DataFrame:
    """How often another incident of its type follows an incident within 200 m and two weeks.

    Burglars and vandals come back: the share tells for which types a patrol after an incident pays.
    Copies and revisions of an incident, which share its ID, don't follow it.
    """
    timed = located(read_table(spark, base, "crime_records")).withColumn("_us", F.unix_micros(parse_time("Date")))
    rows = timed.filter(F.col("_us").isNotNull()).select(
        F.col("Primary_Type").alias("kind"), F.col("ID").alias("id"), "_us", "lat", "lon")
    found = followed_nearby(rows, RADIUS_KM, PERIOD_DAYS * DAY_US)
    return found.groupBy(F.col("kind").alias("crime_type")).agg(
        F.sum("n").alias("incidents"), F.coalesce(F.sum(F.when(F.col("followed"), F.col("n"))), F.lit(0)).alias("followed")) \
        .withColumn("near_repeat_rate", percent("followed", "incidents", scale=None))


def _distance_sql(a: str, b: str) -> str:
    return (f"2 * {EARTH_KM} * asin(sqrt(least(1.0, pow(sin((radians({b}.lat) - radians({a}.lat)) / 2), 2) + "
            f"cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2))))")


_LOCATED = """located AS (
  SELECT *, TRY_CAST(trim(Latitude) AS DOUBLE) AS lat, TRY_CAST(trim(Longitude) AS DOUBLE) AS lon FROM crime_records),
p AS (SELECT *, CASE WHEN regexp_full_match(Date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)')
                     THEN epoch_us(try_strptime(Date, '%m/%d/%Y %I:%M:%S %p')) END AS us
      FROM located WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)"""

NEAR_REPEAT_RATES_SQL = f"""
WITH {_LOCATED},
a AS (SELECT *, row_number() OVER () AS n FROM p WHERE us IS NOT NULL),
f AS (SELECT DISTINCT a.n FROM a JOIN a b ON a.Primary_Type IS NOT DISTINCT FROM b.Primary_Type AND b.ID <> a.ID
      AND b.us > a.us AND b.us <= a.us + {PERIOD_DAYS * DAY_US} AND {_distance_sql('a', 'b')} <= {RADIUS_KM})
SELECT Primary_Type AS crime_type, count(*) AS incidents, count(f.n) AS followed,
       count(f.n) / count(*) * 100 AS near_repeat_rate
FROM a LEFT JOIN f USING (n) GROUP BY 1
"""


def station_distance_report(spark: SparkSession, base: str) -> DataFrame:
    """Per police station the incidents of its district, their median distance to it, and how many
    of them, and of all incidents, another station is nearer to or it is the nearest of."""
    incidents = located(read_table(spark, base, "crime_records")).select(
        district_int("District").alias("district"), "lat", "lon")
    stations = read_table(spark, base, "police_stations").select(
        district_int("DISTRICT").alias("district"), F.col("DISTRICT_NAME").alias("district_name"),
        F.col("LATITUDE").cast("double").alias("lat"), F.col("LONGITUDE").cast("double").alias("lon"))
    return station_distances(incidents, stations.filter("district is not null"))


_WHOLE = "CASE WHEN regexp_full_match(trim({0}), '[+-]?[0-9]+') THEN TRY_CAST(trim({0}) AS INTEGER) END"

STATION_DISTANCE_REPORT_SQL = f"""
WITH {_LOCATED},
a AS (SELECT row_number() OVER () AS n, {_WHOLE.format('District')} AS district, lat, lon FROM p),
s AS (SELECT {_WHOLE.format('DISTRICT')} AS district, DISTRICT_NAME AS district_name,
             CAST(LATITUDE AS DOUBLE) AS lat, CAST(LONGITUDE AS DOUBLE) AS lon FROM police_stations),
d AS (SELECT a.n, a.district AS own, s.district AS station, {_distance_sql('a', 's')} AS km
      FROM a, s WHERE s.district IS NOT NULL),
best AS (SELECT n, own, min(km) AS least, arg_min(station, (km, station)) AS nearest FROM d GROUP BY 1, 2),
o AS (SELECT d.station, count(*) AS incidents, median(km) AS median_km, count(*) FILTER (least < km) AS elsewhere
      FROM d JOIN best USING (n) WHERE d.own = d.station GROUP BY 1),
c AS (SELECT nearest, count(*) AS n FROM best GROUP BY 1)
SELECT s.district, s.district_name, coalesce(o.incidents, 0), o.median_km, coalesce(o.elsewhere, 0), coalesce(c.n, 0)
FROM s LEFT JOIN o ON o.station = s.district LEFT JOIN c ON c.nearest = s.district WHERE s.district IS NOT NULL
"""


# Cells of about 500 m, and the z-score that chance exceeds in one cell of forty.
CELLS_PER_DEGREE, SIGNIFICANT = 200, 1.96


def significant_hotspots(spark: SparkSession, base: str) -> DataFrame:
    """Where incidents cluster more than chance explains: a grid over the city with a score per cell.

    Unlike k-means centres, which any set of points has, a hotspot here stands out from the rest.
    """
    cells = cell_significance(located(read_table(spark, base, "crime_records")), CELLS_PER_DEGREE)
    return cells.withColumn("hotspot", F.coalesce(F.col("z_score") > SIGNIFICANT, F.lit(False)))


SIGNIFICANT_HOTSPOTS_SQL = f"""
WITH {_LOCATED},
c AS (SELECT CAST(floor(lat * {CELLS_PER_DEGREE}) AS INTEGER) AS r, CAST(floor(lon * {CELLS_PER_DEGREE}) AS INTEGER) AS k,
             count(*) AS n FROM p GROUP BY 1, 2),
s AS (SELECT count(*) AS n, avg(n) AS m, stddev_pop(n) AS d FROM c),
near AS (SELECT a.r, a.k, a.n, sum(b.n) AS s, count(*) AS w
         FROM c a JOIN c b ON b.r BETWEEN a.r - 1 AND a.r + 1 AND b.k BETWEEN a.k - 1 AND a.k + 1 GROUP BY 1, 2, 3),
z AS (SELECT near.*, CASE WHEN s.n > 1 THEN (near.s - w * m) / nullif(d * sqrt((s.n * w - w * w) / (s.n - 1)), 0) END AS z
      FROM near, s)
SELECT r AS cell_row, k AS cell_col, n AS crime_count, CAST(s AS BIGINT) AS nearby_count, z AS z_score,
       coalesce(z > {SIGNIFICANT}, false) AS hotspot
FROM z
"""

"""Jobs that check the incident export before its figures are trusted, and watch them by week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.times import parse_time
from blotter.operators.incidents import incident_columns
from blotter.operators.profile import column_profile
from blotter.operators.spikes import BASELINE_WEEKS, DEVIATIONS, LEAST_COUNT, weekly_spikes
from blotter.sources.tables import INCIDENT_COLUMNS, read_table


def _is_time(text: Column) -> Column:
    return parse_time(text).isNotNull()


def _is_flag(text: Column) -> Column:
    return text.isin("true", "false")


def _is_degrees(limit: int):
    return lambda text: text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z") & (F.abs(text.try_cast("double")) <= limit)


FORMS = {"Date": _is_time, "Updated_On": _is_time, "Arrest": _is_flag, "Domestic": _is_flag,
         "District": lambda text: text.rlike(r"^[0-9]{3}\z"),
         "Latitude": _is_degrees(90), "Longitude": _is_degrees(180)}


def export_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per column of the export: missing, blank, padded and unreadable values, the number of distinct
    values and the commonest one (the smallest text among equals)."""
    return column_profile(incident_columns(read_table(spark, base, "crime_records")), FORMS)


_TIME_SQL = ("regexp_full_match({0}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} (AM|PM)') "
             "AND try_strptime({0}, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL")
_DEGREES_SQL = "regexp_full_match(v, '-?[0-9]+(\\.[0-9]+)?') AND abs(TRY_CAST(v AS DOUBLE)) <= {0}"

EXPORT_QUALITY_REPORT_SQL = f"""
WITH cells AS ({' UNION ALL '.join(f"SELECT '{c}' AS c, {c} AS v FROM crime_records" for c in INCIDENT_COLUMNS)}),
judged AS (SELECT *, trim(v, ' ') = '' AS blank, CASE
    WHEN c IN ('Date', 'Updated_On') THEN {_TIME_SQL.format('v')}
    WHEN c IN ('Arrest', 'Domestic') THEN v IN ('true', 'false')
    WHEN c = 'District' THEN regexp_full_match(v, '[0-9]{{3}}')
    WHEN c = 'Latitude' THEN {_DEGREES_SQL.format(90)}
    WHEN c = 'Longitude' THEN {_DEGREES_SQL.format(180)} ELSE true END AS readable FROM cells),
tops AS (SELECT c, v AS top, count(*) AS n FROM judged WHERE NOT blank GROUP BY 1, 2
         QUALIFY row_number() OVER (PARTITION BY c ORDER BY n DESC, v) = 1)
SELECT c AS column_name, count(*) FILTER (v IS NULL) AS nulls, count(*) FILTER (blank) AS blanks,
       count(*) FILTER (NOT blank AND (v LIKE ' %' OR v LIKE '% ')) AS padded,
       count(*) FILTER (NOT blank AND readable IS NOT true) AS unreadable, count(DISTINCT v) AS distinct_values,
       any_value(top) AS top_value, coalesce(any_value(n), 0) AS top_count
FROM judged LEFT JOIN tops USING (c) GROUP BY 1
"""


def quarantined_incidents(spark: SparkSession, base: str) -> DataFrame:
    """The export rows that have no place in the typed table, as their incident time can't be read."""
    rows = incident_columns(read_table(spark, base, "crime_records"))
    return rows.filter(parse_time("Date").isNull()).withColumn("reason", F.lit("bad_date"))


QUARANTINED_INCIDENTS_SQL = f"""
SELECT {', '.join(INCIDENT_COLUMNS)}, 'bad_date' AS reason FROM crime_records
WHERE ({_TIME_SQL.format('Date')}) IS NOT true
"""


def weekly_crime_spikes(spark: SparkSession, base: str) -> DataFrame:
    """Weeks in which a crime type jumps far above its own recent level in a district.

    A fixed threshold sees only busy districts; here each type and district is compared with itself.
    """
    rows = read_table(spark, base, "crime_records").select(
        F.col("District").alias("district"), F.col("Primary_Type").alias("crime_type"), parse_time("Date").alias("ts"))
    return weekly_spikes(rows, ["district", "crime_type"], "ts")


WEEKLY_CRIME_SPIKES_SQL = f"""
WITH w AS (SELECT District AS d, Primary_Type AS t,
                  CAST(date_trunc('week', try_strptime(Date, '%m/%d/%Y %I:%M:%S %p')) AS DATE) AS week, count(*) AS n
           FROM crime_records WHERE {_TIME_SQL.format('Date')} GROUP BY ALL),
b AS (SELECT w.d, w.t, w.week, w.n, avg(coalesce(p.n, 0)) AS mean, stddev_pop(coalesce(p.n, 0)) AS deviation
      FROM w CROSS JOIN range(1, {BASELINE_WEEKS + 1}) r(k)
      LEFT JOIN w p ON p.d IS NOT DISTINCT FROM w.d AND p.t IS NOT DISTINCT FROM w.t
                   AND p.week = w.week - CAST(7 * k AS INTEGER)
      WHERE w.n >= {LEAST_COUNT} AND w.week - {7 * BASELINE_WEEKS} >= (SELECT min(week) FROM w) GROUP BY ALL)
SELECT d AS district, t AS crime_type, week AS week_start, n AS crime_count, mean AS baseline_mean,
       deviation AS baseline_deviation
FROM b WHERE n > mean + {DEVIATIONS} * deviation + 1e-9
"""

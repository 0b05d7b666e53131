"""Batch reports over the incident export: counts, arrest rates, trends and rankings.

District and type keys are used exactly as given (case and white space matter, NULL is a
group). An arrest is the exact text 'true'. Rates are percentages rounded half up to two
places from the double value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.values import arrest_flag, district_int, finite_double, percent
from blotter.functions.json import json_object
from blotter.operators import incidents as inc
from blotter.operators.counts import count_by, min_support, pearson, rate_by, top_k
from blotter.operators.revisions import head_sample as ordered_head
from blotter.plans.common import default_store
from blotter.session import stage
from blotter.sources.stores import JdbcStore, ParquetStore
from blotter.sources.tables import DECLARED_COLUMNS, bind_columns, read_table

INCIDENTS = "crime_records"


def _incidents(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, INCIDENTS)


def incident_row_count(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the export and rows whose coordinates are both finite doubles, in one pass."""
    df = _incidents(spark, base)
    valid = finite_double("Latitude").isNotNull() & finite_double("Longitude").isNotNull()
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(valid).alias("valid_points"))


INCIDENT_ROW_COUNT_SQL = """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE isfinite(TRY_CAST(trim(Latitude) AS DOUBLE))
                          AND isfinite(TRY_CAST(trim(Longitude) AS DOUBLE))) AS valid_points
FROM crime_records
"""


def count_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Incidents per crime type as given."""
    return count_by(_incidents(spark, base), "Primary_Type", "primary_type")


COUNT_BY_TYPE_SQL = """
SELECT Primary_Type AS primary_type, count(*) AS count FROM crime_records GROUP BY 1
"""


def count_by_district(spark: SparkSession, base: str) -> DataFrame:
    """Incidents per district key as given."""
    return count_by(_incidents(spark, base), "District", "district")


COUNT_BY_DISTRICT_SQL = """
SELECT District AS district, count(*) AS count FROM crime_records GROUP BY 1
"""


def side_counts_by_district(spark: SparkSession, base: str) -> DataFrame:
    """Rows per district in the violence-victim and registered-offender datasets."""
    violence = read_table(spark, base, "violence_victims")
    offenders = read_table(spark, base, "offender_registry")
    parts = [
        count_by(violence, "DISTRICT", "district").select(F.lit("violence").alias("dataset"), "*"),
        count_by(offenders, "DISTRICT", "district").select(F.lit("offenders").alias("dataset"), "*"),
    ]
    return parts[0].unionByName(parts[1])


SIDE_COUNTS_BY_DISTRICT_SQL = """
SELECT 'violence' AS dataset, DISTRICT AS district, count(*) AS count FROM violence_victims GROUP BY 2
UNION ALL
SELECT 'offenders', DISTRICT, count(*) FROM offender_registry GROUP BY 2
"""


def type_rates(df: DataFrame) -> DataFrame:
    return rate_by(df, [F.col("Primary_Type").alias("primary_type")])


def district_rates(df: DataFrame) -> DataFrame:
    return rate_by(df, [F.col("District").alias("district")], total="total_crimes",
                   arrests="total_arrests")


def arrest_rate_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Total, arrests and arrest percentage per crime type; no minimum total."""
    return type_rates(_incidents(spark, base))


ARREST_RATE_BY_TYPE_SQL = """
SELECT Primary_Type AS primary_type, count(*) AS total,
       count(*) FILTER (WHERE Arrest = 'true') AS arrests,
       round(count(*) FILTER (WHERE Arrest = 'true') / count(*) * 100, 2) AS arrest_rate
FROM crime_records GROUP BY 1
"""


def arrest_rate_by_district(spark: SparkSession, base: str) -> DataFrame:
    """Total, arrests and arrest percentage per district; districts without arrests stay."""
    return district_rates(_incidents(spark, base))


ARREST_RATE_BY_DISTRICT_SQL = """
SELECT District AS district, count(*) AS total_crimes,
       count(*) FILTER (WHERE Arrest = 'true') AS total_arrests,
       round(count(*) FILTER (WHERE Arrest = 'true') / count(*) * 100, 2) AS arrest_rate
FROM crime_records GROUP BY 1
"""


def rates_by_type_district(df: DataFrame) -> DataFrame:
    grouped = rate_by(df, [F.col("Primary_Type").alias("crime_type"), F.col("District").alias("district")],
                      total="total_crimes", arrests="total_arrests", decimal=(5, 2))
    return grouped.select("crime_type", "district", district_int("district").alias("district_id"),
                          "total_crimes", "total_arrests", "arrest_rate")


def arrest_rates_by_type_district(spark: SparkSession, base: str) -> DataFrame:
    """The declared stored arrest-rate shape per (type, district), without its race key."""
    return rates_by_type_district(_incidents(spark, base))


ARREST_RATES_BY_TYPE_DISTRICT_SQL = """
SELECT Primary_Type AS crime_type, District AS district,
       CASE WHEN regexp_full_match(trim(District), '[+-]?[0-9]+') THEN TRY_CAST(trim(District) AS INTEGER) END AS district_id,
       count(*) AS total_crimes,
       count(*) FILTER (WHERE Arrest = 'true') AS total_arrests,
       CAST(round(count(*) FILTER (WHERE Arrest = 'true') / count(*) * 100, 2) AS DECIMAL(5,2)) AS arrest_rate
FROM crime_records GROUP BY 1, 2
"""


def arrest_rates_by_type_district_race(spark: SparkSession, base: str) -> DataFrame:
    """Arrest rates per (crime type, district, race), race taken from the arrest bookings.

    Each incident is matched to the distinct races (upper-cased) booked under its case number;
    an incident with bookings of two races counts under both, and one with no booking under a
    NULL race. The bookings are reduced to distinct (case, race) pairs before the join, and
    bookings without a case number are dropped there, since a NULL key never matches.
    """
    df = _incidents(spark, base)
    bookings = read_table(spark, base, "arrest_records")
    races = (bookings.filter(F.col("CASE_NUMBER").isNotNull())
                     .select(F.col("CASE_NUMBER").alias("Case_Number"),
                             F.upper(F.trim("RACE")).alias("race"))
                     .dropDuplicates(["Case_Number", "race"]))
    used = df.select("Case_Number", "Primary_Type", "District", "Arrest")
    # Incidents without a case number match nothing; they bypass the join instead of all
    # landing in one shuffle partition.
    unmatched = used.filter(F.col("Case_Number").isNull()).withColumn("race", F.lit(None).cast("string"))
    joined = used.filter(F.col("Case_Number").isNotNull()).join(races, "Case_Number", "left") \
        .unionByName(unmatched)
    grouped = rate_by(joined, [F.col("Primary_Type").alias("crime_type"),
                               F.col("District").alias("district"), "race"],
                      total="total_crimes", arrests="total_arrests", decimal=(5, 2))
    return grouped.select("crime_type", "district", district_int("district").alias("district_id"),
                          "race", "total_crimes", "total_arrests", "arrest_rate")


def crime_trends_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Incidents per year, month, weekday and hour; unparsable dates form one NULL group."""
    return inc.trends(_incidents(spark, base), hourly=True)


_PARSED_DATE = """CASE WHEN regexp_full_match(Date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)')
            THEN try_strptime(Date, '%m/%d/%Y %I:%M:%S %p') END"""

CRIME_TRENDS_HOURLY_SQL = f"""
WITH t AS (SELECT {_PARSED_DATE} AS ts FROM crime_records)
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       dayname(ts) AS day_of_week, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS crime_count
FROM t GROUP BY 1, 2, 3, 4
"""


def district_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson's r of per-district incident totals against per-district arrest totals."""
    per_district = district_rates(_incidents(spark, base))
    return pearson(per_district, "total_crimes", "total_arrests")


DISTRICT_CORRELATION_SQL = """
WITH d AS (SELECT District, count(*) AS x, count(*) FILTER (WHERE Arrest = 'true') AS y
           FROM crime_records GROUP BY 1)
SELECT CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS pearson
FROM d
"""


def top_types(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k most frequent crime types, ties by type ascending, NULL first."""
    counts = count_by(_incidents(spark, base), "Primary_Type", "primary_type")
    return top_k(counts, [F.desc("count"), F.asc_nulls_first("primary_type")], k)


TOP_TYPES_SQL = """
SELECT Primary_Type AS primary_type, count(*) AS count FROM crime_records GROUP BY 1
ORDER BY count DESC, primary_type ASC NULLS FIRST LIMIT 10
"""


def top_districts(spark: SparkSession, base: str, k: int = 15) -> DataFrame:
    """The k districts with the most incidents, ties by district ascending, NULL first."""
    counts = count_by(_incidents(spark, base), "District", "district")
    return top_k(counts, [F.desc("count"), F.asc_nulls_first("district")], k)


TOP_DISTRICTS_SQL = """
SELECT District AS district, count(*) AS count FROM crime_records GROUP BY 1
ORDER BY count DESC, district ASC NULLS FIRST LIMIT 15
"""


def top_arrest_types(spark: SparkSession, base: str, min_total: int = 100, k: int = 10) -> DataFrame:
    """The k types with the highest arrest rate among types with more than ``min_total`` rows."""
    rates = min_support(type_rates(_incidents(spark, base)), min_total)
    return top_k(rates, [F.desc("arrest_rate"), F.asc_nulls_first("primary_type")], k)


TOP_ARREST_TYPES_SQL = ARREST_RATE_BY_TYPE_SQL.rstrip() + """
HAVING count(*) > 100 ORDER BY arrest_rate DESC, primary_type ASC NULLS FIRST LIMIT 10
"""


def stored_rates(df: DataFrame) -> DataFrame:
    """The stored arrest-rate table: per crime type, decimal(10,2) rate, no minimum total."""
    return rate_by(df, [F.col("Primary_Type").alias("crime_type")], total="total_crimes",
                   arrests="total_arrests", decimal=(10, 2))


def top_stored_rates(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k highest stored arrest rates by crime type, ties by type ascending, NULL first."""
    rates = stored_rates(_incidents(spark, base))
    return top_k(rates, [F.desc("arrest_rate"), F.asc_nulls_first("crime_type")], k)


ARREST_RATES_TABLE_SQL = """
SELECT Primary_Type AS crime_type, count(*) AS total_crimes,
       count(*) FILTER (WHERE Arrest = 'true') AS total_arrests,
       CAST(round(count(*) FILTER (WHERE Arrest = 'true') / count(*) * 100, 2) AS DECIMAL(10,2)) AS arrest_rate
FROM crime_records GROUP BY 1
"""

TOP_STORED_RATES_SQL = ARREST_RATES_TABLE_SQL.rstrip() + """
ORDER BY arrest_rate DESC, crime_type ASC NULLS FIRST LIMIT 10
"""


def parse_incident_time(spark: SparkSession, base: str) -> DataFrame:
    """``id, date, ts`` with the strict parse of the incident time."""
    return inc.parsed_times(_incidents(spark, base))


PARSE_INCIDENT_TIME_SQL = f"""
SELECT ID AS id, Date AS date, {_PARSED_DATE} AS ts FROM crime_records
"""


def calendar_parts(spark: SparkSession, base: str) -> DataFrame:
    """``id, ts, year, month, day_of_week, hour`` per incident."""
    return inc.with_calendar(_incidents(spark, base))


CALENDAR_PARTS_SQL = f"""
WITH t AS (SELECT ID, {_PARSED_DATE} AS ts FROM crime_records)
SELECT ID AS id, ts, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       dayname(ts) AS day_of_week, CAST(hour(ts) AS INTEGER) AS hour FROM t
"""


def arrested_incidents(spark: SparkSession, base: str) -> DataFrame:
    """Export rows whose Arrest flag is exactly 'true'."""
    return inc.arrests_only(_incidents(spark, base))


ARRESTED_INCIDENTS_SQL = """
SELECT * FROM crime_records WHERE Arrest = 'true'
"""


def valid_points(spark: SparkSession, base: str) -> DataFrame:
    """``id, latitude, longitude`` for incidents with finite coordinates."""
    return inc.valid_coordinates(_incidents(spark, base))


VALID_POINTS_SQL = """
WITH p AS (SELECT ID AS id, TRY_CAST(trim(Latitude) AS DOUBLE) AS latitude,
                  TRY_CAST(trim(Longitude) AS DOUBLE) AS longitude FROM crime_records)
SELECT * FROM p WHERE isfinite(latitude) AND isfinite(longitude)
"""


def point_features(spark: SparkSession, base: str) -> DataFrame:
    """``id, features`` = [latitude, longitude] for incidents with finite coordinates."""
    return inc.point_features(_incidents(spark, base))


def typed_incidents(spark: SparkSession, base: str) -> DataFrame:
    """The typed incident schema: parsed time, district number, arrest flag, coordinates."""
    return inc.typed_incidents(_incidents(spark, base))


def incidents_to_events(spark: SparkSession, base: str) -> DataFrame:
    """The eight string fields of an incident message per export row; NULL becomes ''."""
    return inc.to_events(_incidents(spark, base))


INCIDENTS_TO_EVENTS_SQL = """
SELECT coalesce(Case_Number, '') AS case_number, coalesce(Date, '') AS date,
       coalesce(Block, '') AS block, coalesce(Primary_Type, '') AS primary_type,
       coalesce(District, '') AS district, coalesce(Arrest, '') AS arrest,
       coalesce(Latitude, '') AS latitude, coalesce(Longitude, '') AS longitude
FROM crime_records
"""


def encode_event_json(spark: SparkSession, base: str) -> DataFrame:
    """``id, value``: every export row as the JSON value of an incident message."""
    df = _incidents(spark, base)
    fields = {name: F.coalesce(F.col(src), F.lit("")) for name, src in inc.EVENT_SOURCES}
    return df.select(F.col("ID").alias("id"), json_object(fields).alias("value"))


def head_sample(spark: SparkSession, base: str, n: int = 50_000) -> DataFrame:
    """The first n incidents by incident time, as a working sample."""
    return ordered_head(_incidents(spark, base), n)


@dataclass
class IncidentReport:
    """The batch report's parts; ``districts`` is its main table."""

    row_count: DataFrame
    top_types: DataFrame
    top_arrest_types: DataFrame
    top_districts: DataFrame
    districts: DataFrame

    def side_reports(self) -> dict[str, DataFrame]:
        return {"row_count": self.row_count, "top_types": self.top_types,
                "top_arrest_types": self.top_arrest_types, "top_districts": self.top_districts}


def _report(df: DataFrame, min_total: int, district_k: int,
            district_names: tuple[str, str, str, str]) -> IncidentReport:
    """Every part from one pass: rows and arrests per (type, district) are counted once and
    staged (a table as small as the number of such pairs); the parts sum it up."""
    district, total, arrests, rate = district_names
    pairs = stage(df.groupBy("Primary_Type", "District").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(arrest_flag("Arrest")).alias("_a")), "report-pairs")

    def rolled(key: str, alias: str, n: str, a: str) -> DataFrame:
        summed = pairs.groupBy(F.col(key).alias(alias)).agg(F.sum("_n").alias(n), F.sum("_a").alias(a))
        return summed.withColumn(rate, percent(a, n))

    per_type = rolled("Primary_Type", "primary_type", "total", "arrests")
    per_district = rolled("District", district, total, arrests)
    types = per_type.select("primary_type", F.col("total").alias("count"))
    districts = per_district.select(F.col(district).alias("district"), F.col(total).alias("count"))
    return IncidentReport(
        row_count=pairs.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows")),
        top_types=top_k(types, [F.desc("count"), F.asc_nulls_first("primary_type")], 10),
        top_arrest_types=top_k(min_support(per_type, min_total),
                               [F.desc("arrest_rate"), F.asc_nulls_first("primary_type")], 10),
        top_districts=top_k(districts, [F.desc("count"), F.asc_nulls_first("district")], district_k),
        districts=per_district,
    )


def write_side_reports(store: ParquetStore | JdbcStore, prefix: str,
                       parts: dict[str, DataFrame]) -> None:
    """Store a job's side reports as tables ``<prefix>_<part>``."""
    for name, part in parts.items():
        store.overwrite(part, f"{prefix}_{name}")


def incident_report(spark: SparkSession, base: str) -> IncidentReport:
    """The clean batch report: row count, the 10 most frequent types, the 10 types over 100
    rows by arrest rate, the 15 busiest districts, and the 15 districts by arrest rate."""
    df = _incidents(spark, base)
    report = _report(df, 100, 15, ("district", "total_crimes", "total_arrests", "arrest_rate"))
    report.districts = top_k(report.districts,
                             [F.desc("arrest_rate"), F.asc_nulls_first("district")], 15)
    return report


def incident_report_batch(spark: SparkSession, base: str,
                          store: ParquetStore | JdbcStore | None = None) -> DataFrame:
    """The clean report: its side reports are stored (``incident_report_*`` tables) and its
    main table, the 15 districts with the highest arrest rate, is returned."""
    report = incident_report(spark, base)
    write_side_reports(store or default_store(spark, base), "incident_report", report.side_reports())
    return report.districts


INCIDENT_REPORT_BATCH_SQL = ARREST_RATE_BY_DISTRICT_SQL.rstrip() + """
ORDER BY arrest_rate DESC, district ASC NULLS FIRST LIMIT 15
"""


def typed_report(spark: SparkSession, base: str) -> IncidentReport:
    """The typed report: the eight declared columns bound by name, the 10 most frequent types,
    the 10 types over 50 rows by arrest rate, the 20 busiest districts, and every district's
    statistics ordered by district."""
    df = bind_columns(_incidents(spark, base), DECLARED_COLUMNS)
    report = _report(df, 50, 20, ("District", "total", "arrests", "arrest_rate"))
    report.districts = report.districts.orderBy(F.asc_nulls_first("District"))
    return report


def typed_incident_report(spark: SparkSession, base: str,
                          store: ParquetStore | JdbcStore | None = None) -> DataFrame:
    """The typed report: side reports stored (``typed_report_*`` tables); every district's
    statistics, by district, returned."""
    report = typed_report(spark, base)
    write_side_reports(store or default_store(spark, base), "typed_report", report.side_reports())
    return report.districts


TYPED_INCIDENT_REPORT_SQL = """
SELECT District, count(*) AS total, count(*) FILTER (WHERE Arrest = 'true') AS arrests,
       round(count(*) FILTER (WHERE Arrest = 'true') / count(*) * 100, 2) AS arrest_rate
FROM crime_records GROUP BY 1 ORDER BY District ASC NULLS FIRST
"""


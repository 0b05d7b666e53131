"""Jobs that link datasets by case number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.cases import clearance, serving_totals
from blotter.plans.topic import MESSAGES_SQL, STATUS_SQL
from blotter.sources.tables import read_table
from blotter.sources.topic import valid_messages


def violence_clearance(spark: SparkSession, base: str) -> DataFrame:
    """The share of violent cases that led to an arrest, per kind of victimisation."""
    return clearance(*[read_table(spark, base, t) for t in ("violence_victims", "crime_records", "arrest_records")])


_RATE = "round({0} / {1} * 100, 2)"

VIOLENCE_CLEARANCE_SQL = f"""
WITH v AS (SELECT VICTIMIZATION AS kind, nullif(CASE_NUMBER, '') AS c FROM violence_victims),
k AS (SELECT DISTINCT kind, c FROM v WHERE c IS NOT NULL),
j AS (SELECT kind, c IN (SELECT Case_Number FROM crime_records WHERE Case_Number IS NOT NULL) AS matched,
             c IN (SELECT Case_Number FROM crime_records WHERE Arrest = 'true' AND Case_Number IS NOT NULL)
             OR c IN (SELECT CASE_NUMBER FROM arrest_records WHERE CASE_NUMBER IS NOT NULL) AS arrest FROM k),
s AS (SELECT kind, count(*) AS cases, count(*) FILTER (matched) AS matched_cases,
             count(*) FILTER (matched AND arrest) AS cleared_cases FROM j GROUP BY 1),
n AS (SELECT kind, count(*) AS victims FROM v GROUP BY 1)
SELECT n.kind AS victimization, victims, coalesce(cases, 0) AS cases, coalesce(matched_cases, 0) AS matched_cases,
       coalesce(cleared_cases, 0) AS cleared_cases,
       {_RATE.format('cleared_cases', 'nullif(matched_cases, 0)')} AS clearance_rate
FROM n LEFT JOIN s ON n.kind IS NOT DISTINCT FROM s.kind
"""


def serving_district_totals(spark: SparkSession, base: str) -> DataFrame:
    """District totals and arrest rates over the export and the topic's incidents it lacks so far."""
    messages = read_table(spark, base, "crime_topic").withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    return serving_totals(read_table(spark, base, "crime_records"), valid_messages(messages))


SERVING_DISTRICT_TOTALS_SQL = f"""
WITH {MESSAGES_SQL},
m AS (SELECT json_extract_string(doc, '$.case_number') AS c, json_extract_string(doc, '$.district') AS district,
             json_extract_string(doc, '$.arrest') AS arrest, ts, "partition", "offset"
      FROM msg WHERE {STATUS_SQL} = 'ok'),
live AS (SELECT DISTINCT ON (c) * FROM m
         WHERE c NOT IN (SELECT Case_Number FROM crime_records WHERE Case_Number IS NOT NULL)
         ORDER BY c, ts DESC, "partition" DESC, "offset" DESC),
every AS (SELECT District AS district, Arrest AS arrest, 1 AS b, 0 AS l FROM crime_records
          UNION ALL SELECT district, arrest, 0, 1 FROM live)
SELECT district, CAST(sum(b) AS BIGINT) AS batch_count, CAST(sum(l) AS BIGINT) AS live_count,
       count(*) AS total_crimes, count(*) FILTER (arrest = 'true') AS total_arrests,
       {_RATE.format("count(*) FILTER (arrest = 'true')", 'count(*)')} AS arrest_rate
FROM every GROUP BY 1
"""

"""District comparisons across the incident, violence-victim and offender datasets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import compare as cmp
from blotter.operators.counts import pearson, top_k
from blotter.plans.common import default_store
from blotter.sources.stores import JdbcStore, ParquetStore
from blotter.session import stage
from blotter.sources.tables import read_table


def crime_vs_arrests(spark: SparkSession, base: str) -> DataFrame:
    """District totals with arrest counts; districts without arrests (and NULL) drop out."""
    return cmp.crime_vs_arrests(read_table(spark, base, "crime_records"))


CRIME_VS_ARRESTS_SQL = """
WITH d AS (SELECT District AS district, count(*) AS crime_count,
                  count(*) FILTER (WHERE Arrest = 'true') AS arrest_count
           FROM crime_records GROUP BY 1)
SELECT district, crime_count, arrest_count, arrest_count / crime_count * 100 AS arrest_rate
FROM d WHERE district IS NOT NULL AND arrest_count > 0
"""


def crime_vs_violence(spark: SparkSession, base: str) -> DataFrame:
    """Per-district arrest statistics joined to victim counts of the violence dataset."""
    return cmp.crime_vs_violence(read_table(spark, base, "crime_records"),
                                 read_table(spark, base, "violence_victims"))


_RATES_CTE = """r AS (SELECT District AS district, count(*) AS total_crimes,
                  round(count(*) FILTER (WHERE Arrest = 'true') / count(*) * 100, 2) AS arrest_rate
           FROM crime_records GROUP BY 1)"""

CRIME_VS_VIOLENCE_SQL = f"""
WITH {_RATES_CTE},
v AS (SELECT DISTRICT AS district, count(*) AS violence_count FROM violence_victims GROUP BY 1)
SELECT r.district, total_crimes, violence_count, arrest_rate FROM r JOIN v ON r.district = v.district
"""


def crime_vs_optional_side(spark: SparkSession, base: str) -> DataFrame:
    """The 15 busiest districts compared with the arrest dataset if it had a district column;
    it has none, so incident totals and rates alone."""
    return cmp.crime_vs_optional(read_table(spark, base, "crime_records"),
                                 read_table(spark, base, "arrest_records"))


CRIME_VS_OPTIONAL_SIDE_SQL = f"""
WITH {_RATES_CTE}
SELECT district, total_crimes, arrest_rate FROM r
ORDER BY total_crimes DESC, district ASC NULLS FIRST LIMIT 15
"""


def crime_per_offender(spark: SparkSession, base: str) -> DataFrame:
    """Incidents per registered offender in districts present in both datasets."""
    return cmp.crime_per_offender(read_table(spark, base, "crime_records"),
                                  read_table(spark, base, "offender_registry"))


CRIME_PER_OFFENDER_SQL = """
WITH c AS (SELECT District AS district, count(*) AS crime_count FROM crime_records GROUP BY 1),
o AS (SELECT DISTRICT AS district, count(*) AS sex_offender_count FROM offender_registry GROUP BY 1)
SELECT c.district, crime_count, sex_offender_count, crime_count / sex_offender_count AS crime_per_offender
FROM c JOIN o ON c.district = o.district
"""


@dataclass
class DistrictComparison:
    """The comparison report: victims joined to rates, the rate ranking and Pearson's r."""

    busiest: DataFrame
    top_rates: DataFrame
    correlation: DataFrame


def district_comparison(spark: SparkSession, base: str) -> DistrictComparison:
    """The three parts from one pass over the incidents: per-district totals are staged (one
    row per district) and feed the join, the ranking and the correlation."""
    incidents = read_table(spark, base, "crime_records")
    violence = read_table(spark, base, "violence_victims")
    rates = stage(cmp.district_rates(incidents), "district-rates")
    victims = cmp.side_counts(violence, "violence_count")
    joined = rates.join(victims, "district", "inner").select(
        "district", "total_crimes", "violence_count", "arrest_rate")
    return DistrictComparison(
        busiest=top_k(joined, [F.desc("total_crimes"), F.asc_nulls_first("district")], 15),
        top_rates=top_k(rates, [F.desc("arrest_rate"), F.asc_nulls_first("district")], 15),
        correlation=pearson(rates, "total_crimes", "total_arrests"),
    )


def district_comparison_report(spark: SparkSession, base: str,
                               store: ParquetStore | JdbcStore | None = None) -> DataFrame:
    """The comparison report: the rate ranking and Pearson's r are stored
    (``comparison_top_rates``, ``comparison_correlation``), and the 15 busiest districts present
    in the violence dataset, with victim counts and rates, are returned."""
    report = district_comparison(spark, base)
    store = store or default_store(spark, base)
    store.overwrite(report.top_rates, "comparison_top_rates")
    store.overwrite(report.correlation, "comparison_correlation")
    return report.busiest


DISTRICT_COMPARISON_REPORT_SQL = CRIME_VS_VIOLENCE_SQL.rstrip() + """
ORDER BY total_crimes DESC, r.district ASC NULLS FIRST LIMIT 15
"""


def store_correlations(spark: SparkSession, base: str,
                       store: ParquetStore | JdbcStore | None = None) -> DataFrame:
    """Replace the correlations table with the three comparisons in long form; returns it."""
    store = store or default_store(spark, base)
    table = cmp.correlations_table(read_table(spark, base, "crime_records"),
                                   read_table(spark, base, "violence_victims"),
                                   read_table(spark, base, "offender_registry"))
    store.overwrite(table, "correlations")
    return store.read(spark, "correlations")

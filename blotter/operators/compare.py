"""District comparisons across datasets.

Each side is aggregated to one row per district before joining, so a join never multiplies
rows and its inputs are as small as the number of districts. District keys compare as exact
strings; a NULL key never matches. Adaptive execution broadcasts the smaller aggregated side
once its measured size is under the broadcast threshold and keeps a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.values import arrest_flag, district_int, percent, safe_ratio
from blotter.operators.counts import rate_by


def district_rates(incidents: DataFrame, total: str = "total_crimes",
                   arrests: str = "total_arrests") -> DataFrame:
    """``district, total, arrests, arrest_rate`` per District as given, NULL included."""
    return rate_by(incidents, [F.col("District").alias("district")], total=total, arrests=arrests)


def side_counts(side: DataFrame, name: str, column: str = "DISTRICT") -> DataFrame:
    """``district, <name>``: rows of a side dataset per district as given."""
    return side.groupBy(F.col(column).alias("district")).agg(F.count(F.lit(1)).alias(name))


def crime_vs_arrests(incidents: DataFrame) -> DataFrame:
    """Districts with at least one arrest: counts and the unrounded arrest percentage."""
    grouped = incidents.groupBy(F.col("District").alias("district")).agg(
        F.count(F.lit(1)).alias("crime_count"), F.count_if(arrest_flag("Arrest")).alias("arrest_count"))
    kept = grouped.filter(F.col("district").isNotNull() & (F.col("arrest_count") > 0))
    return kept.withColumn("arrest_rate", percent("arrest_count", "crime_count", None))


def crime_vs_violence(incidents: DataFrame, violence: DataFrame) -> DataFrame:
    """Per-district arrest statistics joined to victim counts; districts on both sides only."""
    rates = district_rates(incidents)
    victims = side_counts(violence, "violence_count")
    return rates.join(victims, "district", "inner").select(
        "district", "total_crimes", "violence_count", "arrest_rate")


def district_column(side: DataFrame) -> str | None:
    """The side table's district column, matched without regard to case, or None."""
    for c in side.columns:
        if c.lower() == "district":
            return c
    return None


def crime_vs_optional(incidents: DataFrame, side: DataFrame, k: int = 15) -> DataFrame:
    """Compare with ``side`` when it has a district column, else report incident totals alone.

    Either way the k districts with the most incidents, ties by district ascending.
    """
    column = district_column(side)
    if column is not None:
        joined = crime_vs_violence(incidents, side.withColumnRenamed(column, "DISTRICT"))
        return joined.orderBy(F.desc("total_crimes"), F.asc_nulls_first("district")).limit(k)
    rates = district_rates(incidents).select("district", "total_crimes", "arrest_rate")
    return rates.orderBy(F.desc("total_crimes"), F.asc_nulls_first("district")).limit(k)


def crime_per_offender(incidents: DataFrame, offenders: DataFrame) -> DataFrame:
    """Incidents per registered offender in districts present on both sides (unrounded)."""
    crimes = side_counts(incidents, "crime_count", "District")
    registrants = side_counts(offenders, "sex_offender_count")
    joined = crimes.join(registrants, "district", "inner")
    return joined.withColumn("crime_per_offender", safe_ratio("crime_count", "sex_offender_count"))


def correlations_table(incidents: DataFrame, violence: DataFrame, offenders: DataFrame) -> DataFrame:
    """The three comparisons in long form: ``correlation_type, district, value, metadata``.

    ``district`` is the key as an integer and ``metadata`` a JSON object of the counts.
    """
    arrests = crime_vs_arrests(incidents).select(
        F.lit("crime_vs_arrests").alias("correlation_type"), "district",
        F.col("arrest_rate").alias("value"),
        F.to_json(F.struct("crime_count", "arrest_count")).alias("metadata"))
    crimes = side_counts(incidents, "crime_count", "District")
    victims = side_counts(violence, "violence_count")
    violent = crimes.join(victims, "district", "inner").select(
        F.lit("crime_vs_violence").alias("correlation_type"), "district",
        F.col("violence_count").cast("double").alias("value"),
        F.to_json(F.struct("crime_count", "violence_count")).alias("metadata"))
    per_offender = crime_per_offender(incidents, offenders).select(
        F.lit("crime_per_offender").alias("correlation_type"), "district",
        F.col("crime_per_offender").alias("value"),
        F.to_json(F.struct("crime_count", "sex_offender_count")).alias("metadata"))
    long_form = arrests.unionByName(violent).unionByName(per_offender)
    return long_form.select("correlation_type", district_int("district").alias("district"),
                            F.col("value").cast("double"), "metadata")

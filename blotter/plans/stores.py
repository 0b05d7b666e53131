"""Jobs that write result tables: the typed incident table, the current-version table,
crime trends and stored arrest rates. Each returns the table as stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.times import parse_time
from blotter.operators import incidents as inc
from blotter.operators.revisions import current_versions
from blotter.plans.common import default_store
from blotter.plans.reports import ARREST_RATES_TABLE_SQL, stored_rates
from blotter.session import stage
from blotter.sources.export_lines import parse_lines
from blotter.sources.stores import JdbcStore, ParquetStore
from blotter.sources.tables import INCIDENT_COLUMNS, read_table
from blotter.sources.versioned import VersionedTable


def store_typed_incidents(spark: SparkSession, base: str,
                          store: ParquetStore | None = None) -> DataFrame:
    """Write the typed incident table partitioned by year and month of the incident time.

    Rows whose time does not parse go unchanged to ``incidents_quarantine`` with reason
    'bad_date'; written plus quarantined rows are the input rows.
    """
    store = store or default_store(spark, base)
    raw = read_table(spark, base, "crime_records")
    typed = inc.typed_incidents(raw)
    dated = typed.filter(F.col("ts").isNotNull()).withColumn("year", F.year("ts")) \
                 .withColumn("month", F.month("ts"))
    store.overwrite(dated, "incidents", partition_by=["year", "month"])
    bad = raw.filter(parse_time("Date").isNull()).withColumn("reason", F.lit("bad_date"))
    store.overwrite(bad, "incidents_quarantine")
    # With the schema given, a table without rows (and so without files) reads as empty.
    return store.read(spark, "incidents", schema=dated.schema)


def incident_table(store: ParquetStore, name: str) -> VersionedTable:
    """A stored incident table with one current version for each ID."""
    return VersionedTable(store.path(name), "ID", INCIDENT_COLUMNS)


def merge_incident_revisions(spark: SparkSession, base: str,
                             store: ParquetStore | None = None) -> DataFrame:
    """Upsert the export into the current-version table: one row per ID, revised last.

    Only the parts of the table that the export changes are written anew, so merging the same input
    again writes nothing.
    """
    table = incident_table(store or default_store(spark, base), "incidents_current")
    table.merge(read_table(spark, base, "crime_records"), current_versions)
    return table.read(spark)


def import_export_files(spark: SparkSession, base: str, store: ParquetStore | None = None) -> DataFrame:
    """Import raw export files into the incident table: the lines are cleaned, parsed and merged by ID.

    The table starts with the incidents exported so far. Lines without an ID can't be merged; they go
    to ``import_quarantine`` with their file and line number.
    """
    store = store or default_store(spark, base)
    table = incident_table(store, "incidents_imported")
    table.merge(read_table(spark, base, "crime_records"), current_versions)
    parsed = stage(parse_lines(read_table(spark, base, "crime_csv_lines")), "parsed-lines")
    store.overwrite(parsed.filter("ID is null"), "import_quarantine")
    table.merge(parsed.filter("ID is not null"), current_versions)
    return table.read(spark)


def store_crime_trends(spark: SparkSession, base: str,
                       store: ParquetStore | JdbcStore | None = None) -> DataFrame:
    """Replace ``crime_trends`` with incidents per year, month and weekday."""
    store = store or default_store(spark, base)
    store.overwrite(inc.trends(read_table(spark, base, "crime_records")), "crime_trends")
    return store.read(spark, "crime_trends")


_PARSED_DATE = """CASE WHEN regexp_full_match(Date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)')
            THEN try_strptime(Date, '%m/%d/%Y %I:%M:%S %p') END"""

STORE_CRIME_TRENDS_SQL = f"""
WITH t AS (SELECT {_PARSED_DATE} AS ts FROM crime_records)
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       dayname(ts) AS day_of_week, count(*) AS crime_count
FROM t GROUP BY 1, 2, 3
"""


def store_arrest_rates(spark: SparkSession, base: str,
                       store: ParquetStore | JdbcStore | None = None) -> DataFrame:
    """Replace ``arrest_rates`` with per-type totals, arrests and a decimal(10,2) rate."""
    store = store or default_store(spark, base)
    store.overwrite(stored_rates(read_table(spark, base, "crime_records")), "arrest_rates")
    return store.read(spark, "arrest_rates")


STORE_ARREST_RATES_SQL = ARREST_RATES_TABLE_SQL

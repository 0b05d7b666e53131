"""Readers and writers: named Parquet tables, CSV exports, raw export lines, the incident
topic, result stores (Parquet folders or JDBC), the alert document log and topic publishing."""

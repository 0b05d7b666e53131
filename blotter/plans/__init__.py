"""End-to-end jobs. Each takes a session and the folder holding the input tables (one Parquet
table per name, such as ``crime_records.parquet``) and returns its result as a DataFrame.
Jobs that store results write below the shared folder named by ``spark.checkpoint.dir``
unless given a store."""

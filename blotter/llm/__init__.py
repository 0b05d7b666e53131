"""Preparing text corpora for language-model training, as Spark jobs over document tables.

Each module holds one operation: a function from DataFrames to a DataFrame with its own
parameters, and a job ``name(spark, tables)`` that applies it to the named tables of a folder.
"""

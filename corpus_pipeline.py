"""The corpus pipeline: from raw documents to tokens for training.

Each stage takes the documents that the one before it kept, and is written as a table in the shared
folder before the next one starts, so a lost executor repeats part of one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blotter.llm.contamination import drop_contaminated
from blotter.llm.lines import drop_repeated_lines
from blotter.llm.pieces import encode_documents, read_model
from blotter.llm.quality import drop_low_quality
from blotter.llm.simhash import drop_near_duplicates
from blotter.session import stage, unstage
from blotter.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents whose text fails the quality rules of its language and source."""
    return drop_low_quality(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take lines out of texts that repeat an earlier line."""
    return drop_repeated_lines(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table."""
    return drop_contaminated(docs, read_table(spark, tables, "benchmark"))


def encode_as_pieces(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Turn texts into SentencePiece ids."""
    return encode_documents(docs, read_model())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("encoding", encode_as_pieces),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs, previous = read_table(spark, tables, "documents"), None
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables), f"pipeline-{name}")
        if previous is not None:
            unstage(previous)
        previous = docs
    return docs

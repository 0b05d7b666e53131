"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

import functools
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.components import component_roots
from blotter.session import stage
from blotter.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Shingle hashes whose bits are counted at once; it bounds the memory that one long text takes.
_COUNTED_AT_ONCE = 1 << 16

_hash = functools.partial(xxhash.xxh64_intdigest, seed=HASH_SEED)


def simhash(data: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text, as a signed number.

    The text's ASCII letters are lower-cased and its words are what ASCII white space separates.
    A bit is 1 if it is set in over half of the hashes of all runs of ``words`` words, repeats
    included; a shorter text is one run, and a text without words (or NULL) has fingerprint 0.
    """
    tokens = data.lower().split() if data else []
    if not tokens:
        return 0
    runs = (map(b" ".join, zip(*(tokens[i:] for i in range(words)), strict=False))
            if len(tokens) > words else [b" ".join(tokens)])
    hashes = np.fromiter(map(_hash, runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _COUNTED_AT_ONCE):
        part = hashes[at:at + _COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """``simhash`` of a string column."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(x, words) for x in texts], dtype="int64")

    return of(text.cast("binary"))


def near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS,
                    words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are ignored. Returns
    (``doc_id``, ``fingerprint`` bigint, ``component_id``): one row per input row, with the
    smallest id reachable, its own included. A NULL or empty text has fingerprint 0 and is
    linked like any other. Rows without an id belong to a group but never name it; a group of
    such rows alone has a NULL component. Rows that repeat an id each follow their own text.

    Each distinct fingerprint is sent to every value within half the distance. Two fingerprints
    within the distance meet at such a value, and all that meet there are within the distance of
    each other, so linking each to the smallest fingerprint there keeps every link, with fewer
    rows than there are pairs. That takes an even ``max_bits``.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be an even number of bits")
    marked = stage(docs.select("doc_id", fingerprint(F.col("text"), words).alias("fingerprint")),
                   "fingerprints")
    # A group of copies is one row from here on.
    distinct = stage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                     "distinct-fingerprints")
    flips = [sum(1 << b for b in bits) for n in range(max_bits // 2 + 1)
             for bits in combinations(range(64), n)]
    signed = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in flips])
    ball = distinct.select(F.col("fingerprint").alias("a"), F.explode(signed).alias("flip"))
    meeting = Window.partitionBy(F.col("a").bitwiseXOR(F.col("flip")))
    links = (ball.select("a", F.min("a").over(meeting).alias("b")).filter("a != b").distinct()
             .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
    named = distinct.join(component_roots(links), F.col("fingerprint") == F.col("node"), "left") \
        .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    least = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = named.join(least, "root").select("fingerprint", "component_id")
    return (marked.join(groups, "fingerprint", "left")
            .select("doc_id", "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS,
                         words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: that with the smallest id.

    All columns stay as they are. Rows that repeat an id are one document and stay or go
    together; rows without an id stay.
    """
    dropped = (near_duplicates(docs, max_bits, words).groupBy("doc_id")
               .agg(F.min("component_id").alias("least")).filter("doc_id > least")
               .select("doc_id"))
    return docs.join(stage(dropped, "near-duplicates"), "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its fingerprint in hex and the smallest id of its group."""
    found = near_duplicates(read_table(spark, tables, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))

"""Removing lines that repeat an earlier line of the corpus, but for one word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import stage
from blotter.sources.tables import read_table

# Lines of fewer words stay.
MIN_WORDS = 1
# Lines of at least so many words count as repeats when one word was changed, added or left out.
NEAR_WORDS = 10

# A line whose copies make up one in so many of all lines is joined by broadcast. There can be no
# more such lines than this, whatever the size of the corpus.
MAX_COMMON = 10_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _words(line: Column) -> Column:
    """The lower-case words of a line."""
    spaced = F.lower(line)
    for space in "\t\r\x0b\x0c":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def _halves(words: Column, n: Column) -> Column:
    """Hashes of which two lines share at least one if a single word sets them apart.

    One edit leaves the first or the second half of the shorter line intact. So each line gives
    its halves as they are for its own length and for a line with a word less.
    """
    parts = []
    for length in (n, n - 1):
        half = F.floor(length / 2).cast("int")
        parts += [F.xxhash64(F.lit("head"), length, F.slice(words, F.lit(1), half)),
                  F.xxhash64(F.lit("tail"), length,
                             F.slice(words, n - (length - half) + 1, length - half))]
    return F.array(*parts)


def deletion_keys(words: list[str]) -> tuple[int, np.ndarray]:
    """A hash of a line's words, and the hash of the line without each of its words in turn.

    The hashes are sums of word hashes times powers of one number, so every shortened line takes
    one step from the sums before and behind the missing word.
    """
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words))
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(words), _ODD)]), dtype=np.uint64)
    before = np.concatenate([[np.uint64(0)], np.cumsum(hashes * powers[:-1], dtype=np.uint64)])
    shifted = np.concatenate([[np.uint64(0)],
                              np.cumsum(hashes[1:] * powers[:-2], dtype=np.uint64)])
    without = before[:-1] + (shifted[-1] - shifted)
    return int(before[-1:].view(np.int64)[0]), without.view(np.int64)


def one_word_apart(a: list[str], b: list[str]) -> bool:
    """Whether the edit distance of two word lists is at most 1."""
    short, long = sorted((list(a), list(b)), key=len)
    same = next((i for i, (x, y) in enumerate(zip(short, long, strict=False)) if x != y), len(short))
    return len(long) - len(short) <= 1 and (
        short[same + (len(short) == len(long)):] == long[same + 1:])


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS,
                   near_words: int = NEAR_WORDS) -> DataFrame:
    """The lines that repeat an earlier one, with the line that stays for them.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are ignored. Lines end at a line
    feed and are ranked by document id and line number. A line of at least ``min_words`` words
    goes if an earlier line has the same words, letter case and white space aside. From
    ``near_words`` words on, one word may differ, be missing or be added. Returns (``doc_id``,
    ``line``, ``kept_doc_id``, ``kept_line``), lines counted from 0. Rows without an id take no
    part, and rows that repeat an id and text are one document.
    """
    split = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line", "value"))
    words = _words(F.col("value"))
    # Short lines are filtered out behind the table: before it, the words would be split twice.
    lines = stage(split.select(
        "doc_id", "line", F.size(words).alias("n"), F.xxhash64(words).alias("key"),
        F.when(F.size(words) >= near_words, _halves(words, F.size(words))).alias("halves")),
        "line-keys").filter(F.col("n") >= max(min_words, 1))
    distinct = stage(lines.groupBy("key").agg(
        F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("copies"),
        F.any_value("halves").alias("halves")), "distinct-lines")
    near = stage(_near_links(docs, distinct), "near-lines")
    # What stays for a line: the earliest line near it, else its own first copy.
    kept = stage(distinct.select("key", "first", "copies").join(near, "key", "left")
                 .filter("copies > 1 OR earlier IS NOT NULL")
                 .select("key", "copies", F.coalesce("earlier", "first").alias("kept")), "kept-lines")
    # The copies of a common line stay spread over the tasks that read them.
    is_common = F.col("copies") * MAX_COMMON >= lines.count()
    common = F.broadcast(kept.filter(is_common))
    found = lines.join(common, "key").unionByName(
        lines.join(common.select("key"), "key", "left_anti").join(kept.filter(~is_common), "key"))
    return (found.filter(F.struct("doc_id", "line") > F.col("kept"))
            .select("doc_id", "line", F.col("kept.doc_id").alias("kept_doc_id"),
                    F.col("kept.line").alias("kept_line")).distinct())


def _near_links(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """For each distinct line that is one word from an earlier one: ``key`` and that ``earlier``.

    Only lines that share an intact half with another can be near one. Those emit every variant
    with a word less. Lines that differ in one word meet at the variant without it; a line with
    an added word has a variant equal to the shorter line. Each is linked to the earliest line it
    meets, never to all of them, and the words of both are compared.
    """
    halves = distinct.select("key", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("key").alias("a"), F.max("key").alias("b")) \
        .filter("a != b").select("half")
    suspects = halves.join(shared, "half").select("key").distinct() \
        .join(distinct.select("key", "first"), "key")
    wanted = suspects.groupBy(F.col("first.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct(F.col("first.line").alias("line"), "key")).alias("wanted"))
    found = docs.select("doc_id", "text").join(wanted, "doc_id").select(
        "doc_id", F.explode(F.expr("transform(array(split(text, '\\n')), "
                                   "v -> transform(wanted, w -> struct(w.line AS line, w.key AS key, "
                                   "get(v, w.line) AS value)))[0]")).alias("w"))
    worded = stage(found.select(
        F.struct("doc_id", "w.line").alias("first"), F.col("w.key").alias("key"),
        _words(F.col("w.value")).alias("words")).filter(F.xxhash64("words") == F.col("key"))
        .dropDuplicates(["key"]), "near-candidates")
    variants = stage(worded.select("key", "first.doc_id", "first.line", "words").mapInPandas(
        _variants, "key long, doc_id long, line int, variant long, gap int")
        .select("key", F.struct("doc_id", "line").alias("first"), "variant", "gap"), "line-variants")
    whole, without = variants.filter("gap < 0"), variants.filter("gap >= 0")
    least = without.groupBy("variant", "gap").agg(F.min_by("key", "first").alias("other"),
                                                  F.count("*").alias("n")).filter("n > 1")
    changed = without.join(least, ["variant", "gap"]).filter("key != other").select("key", "other")
    added = without.select("variant", F.col("key").alias("longer")).join(whole, "variant") \
        .select(F.col("longer").alias("key"), F.col("key").alias("other"))
    pairs = changed.unionByName(added).unionByName(added.select(F.col("other").alias("key"),
                                                                F.col("key").alias("other"))).distinct()
    apart = F.udf(one_word_apart, "boolean", useArrow=True)
    other = worded.select(F.col("key").alias("other"), F.col("first").alias("earlier"),
                          F.col("words").alias("other_words"))
    return (pairs.join(worded, "key").join(other, "other").filter("earlier < first")
            .filter(apart("words", "other_words"))
            .groupBy("key").agg(F.min("earlier").alias("earlier")))


def _variants(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every line's hash at gap -1, and its hash without the word at each gap."""
    for batch in batches:
        keys = [deletion_keys(words) for words in batch["words"]]
        counts = np.array([len(without) + 1 for _, without in keys], dtype=np.int64)
        rows = {c: np.repeat(batch[c].to_numpy(), counts) for c in ("key", "doc_id", "line")}
        variants = [part for whole, without in keys for part in ([whole], without)]
        first = np.repeat(np.cumsum(counts) - counts, counts)
        yield pd.DataFrame(rows | {
            "variant": np.concatenate(variants) if variants else np.empty(0, np.int64),
            "gap": np.arange(counts.sum()) - first - 1})


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the lines of ``repeated_lines`` taken out of ``text``; all rows and columns stay.

    A document whose every line repeats others is left with an empty text.
    """
    dropped = repeated_lines(docs).groupBy("doc_id").agg(F.collect_list("line").alias("lines"))
    left = F.expr("""array_join(transform(array(split(doc.text, '\\n')), v -> transform(
        array_except(sequence(0, size(v) - 1), dropped.lines), i -> v[i]))[0], '\\n')""")
    text = F.when(F.col("dropped.lines").isNull(), F.col("doc.text")).otherwise(left)
    return docs.alias("doc").join(dropped.alias("dropped"), F.col("doc.doc_id") == F.col("dropped.doc_id"), "left") \
        .select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def document_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every line of the documents that repeats an earlier one, with the line kept for it."""
    return repeated_lines(read_table(spark, tables, "documents"))

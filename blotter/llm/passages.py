"""Passages that repeat text from elsewhere in the corpus."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.session import stage
from blotter.sources.tables import read_table

# Words that a repeated passage needs, unless it is a whole line.
MIN_WORDS = 32

# Odd factors of the rolling hash; _BACK undoes one multiplication by _FORTH modulo 2**64.
_FORTH = 0x9E3779B97F4A7C15
_BACK = pow(_FORTH, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)


# Texts up to this length share one table of powers; blocks are compared together up to it.
_CHARS_AT_ONCE = 1 << 20


@functools.cache
def _shared_powers(base: int) -> np.ndarray:
    return _new_powers(base, _CHARS_AT_ONCE)


def _new_powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, base, np.uint64)]),
                      dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    return _shared_powers(base)[:n + 1] if n <= _CHARS_AT_ONCE else _new_powers(base, n)


class _Words:
    """The words of a text: where each starts and ends in code points, and digests of runs of them.

    White space and the case of ASCII letters don't count.
    """

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        inside = np.concatenate([[False], (codes > 32) & (codes != 0xA0), [False]])
        self.starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
        self.ends = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
        feeds = np.searchsorted(np.flatnonzero(codes == 10), self.starts)
        self.lines = np.append(np.flatnonzero(np.diff(feeds, prepend=-1)), len(self.starts))
        letters = (codes + np.where((codes >= 65) & (codes <= 90), 32, 0)).astype(np.uint64)
        # The first letter of a word is marked, which keeps "ab c" and "a bc" apart.
        letters[self.starts] += np.uint64(1 << 32)
        letters = letters[inside[1:-1]]
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(
            (letters * _MIX ^ letters >> np.uint64(7)) * _powers(_FORTH, len(letters))[:-1],
            dtype=np.uint64)])
        self.place = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        self.back = _powers(_BACK, len(letters))[self.place]

    def digests(self, first: np.ndarray, after: np.ndarray) -> np.ndarray:
        """A digest of each run of words from ``first`` up to but not including ``after``."""
        found = (self.sums[self.place[after]] - self.sums[self.place[first]]) * self.back[first]
        return ((found ^ found >> np.uint64(32)) * _MIX).view(np.int64)


def text_blocks(text: str | None, min_words: int = MIN_WORDS) -> tuple[np.ndarray, ...]:
    """The blocks of a text: digest, mark, and start and end in code points.

    Every run of ``min_words`` words is marked by the least digest of the short runs inside it.
    Neighbouring runs with the same mark at the same place form a block. Marks and blocks follow
    from the words alone, so texts that share a run share its mark, and mostly whole blocks.
    Lines of fewer words are blocks too, with the mark 0.
    """
    words = _Words(text or "")
    short = max(min_words // 3, 1)
    first, after = words.lines[:-1], words.lines[1:]
    brief = after - first < min_words
    first, after = first[brief], after[brief]
    marks = np.zeros(len(first), np.int64)
    if len(words.starts) >= min_words:
        at = np.arange(len(words.starts) - short + 1)
        inner = words.digests(at, at + short)
        least = np.lib.stride_tricks.sliding_window_view(inner, min_words - short + 1).argmin(axis=1)
        least += np.arange(len(least))
        opens = np.flatnonzero(np.diff(least, prepend=-1))
        first = np.concatenate([first, opens])
        after = np.concatenate([after, np.append(opens[1:], len(least)) - 1 + min_words])
        marks = np.concatenate([marks, inner[least[opens]] | 1])
    return words.digests(first, after), marks, words.starts[first], words.ends[after - 1]


def _block_runs(blocks: list[tuple[int, int, int, str]], min_words: int) -> pd.DataFrame:
    """Every run of ``min_words`` words in blocks given as document id, digest, start and text."""
    doc_id, digest, start = (np.array(x, np.int64) for x in list(zip(*blocks, strict=True))[:3])
    words = _Words("\n".join(block[3] for block in blocks))
    behind = np.cumsum([len(block[3]) + 1 for block in blocks])
    after = np.searchsorted(words.starts, behind)
    first = np.concatenate([[0], after[:-1]])
    shift = start - np.concatenate([[0], behind[:-1]])
    # Another text under the same id doesn't hold the block.
    runs = np.where(words.digests(first, after) == digest, np.maximum(after - first - min_words + 1, 0), 0)
    of = np.repeat(np.arange(len(blocks)), runs)
    at = np.arange(len(of)) - (np.cumsum(runs) - runs)[of] + first[of]
    return pd.DataFrame({"digest": words.digests(at, at + min_words), "start": words.starts[at] + shift[of],
                         "end": words.ends[at + min_words - 1] + shift[of], "doc_id": doc_id[of]})


def _later(spans: DataFrame, first: DataFrame) -> DataFrame:
    """The spans whose digest comes earlier too, with the place where it comes first."""
    return spans.join(first, "digest").filter(F.struct("doc_id", "start") > F.col("first")) \
        .select("doc_id", "start", "end", "first")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The passages that repeat an earlier one, as spans of the original text.

    ``docs`` has ``doc_id`` (bigint) and ``text``; other columns are ignored. Every run of at least
    ``min_words`` words that comes earlier too, by document id and position, is found to its last
    word, wherever it was pasted; so is every line of any length that equals an earlier line.
    White space and the case of ASCII letters don't count. Overlapping passages are joined, and
    where one phrase is repeated over and over, all after its first turn is a passage. Returns
    (``doc_id``, ``start``, ``end``, ``first_doc_id``, ``first_start``): offsets in code points, the
    end exclusive, and where the passage's beginning comes first. Rows without an id take no part,
    and rows that repeat an id and text are one document.

    Blocks that equal an earlier one are repeated as a whole. Only where different blocks share a
    mark, mostly at the edges of a passage, are the runs inside them compared one by one.
    """
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [text_blocks(text, min_words) for text in batch["text"]]
            if found:
                digest, mark, start, end = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pd.DataFrame({
                    "digest": digest, "mark": mark, "start": start, "end": end,
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(x[0]) for x in found])})

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held, chars = [], 0
            for doc_id, text, wanted in zip(batch["doc_id"], batch["text"], batch["blocks"], strict=True):
                for block in wanted:
                    held.append((doc_id, block["digest"], block["start"],
                                 (text or "")[block["start"]:block["end"]]))
                    chars += len(held[-1][3]) + 1
                    if chars > _CHARS_AT_ONCE // 2:
                        yield _block_runs(held, min_words)
                        held, chars = [], 0
            if held:
                yield _block_runs(held, min_words)

    known = docs.filter("doc_id IS NOT NULL").select("doc_id", "text")
    every = stage(known.mapInPandas(
        blocks, "digest long, mark long, start int, end int, doc_id long"), "passage-blocks")
    distinct = stage(every.groupBy("digest").agg(
        F.min(F.struct("doc_id", "start", "end")).alias("first"), F.max("mark").alias("mark"),
        F.count("*").alias("n")), "distinct-blocks")
    shared = distinct.filter("mark != 0").groupBy("mark").agg(F.count("*").alias("blocks")) \
        .filter("blocks > 1").select("mark")
    wanted = distinct.join(shared, "mark").groupBy(F.col("first.doc_id").alias("doc_id")).agg(
        F.collect_list(F.struct("digest", "first.start", "first.end")).alias("blocks"))
    single = stage(known.join(wanted, "doc_id").mapInPandas(
        runs, "digest long, start int, end int, doc_id long"), "passage-runs")
    place = F.struct("doc_id", "start")
    later = _later(every, distinct.filter("n > 1").select(
        "digest", F.struct("first.doc_id", "first.start").alias("first"))).unionByName(
        _later(single, single.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n"))
               .filter("n > 1").drop("n")))
    before = Window.partitionBy("doc_id").orderBy("start", "end")
    opened = F.coalesce(F.col("start") > F.max("end").over(
        before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    return (later.withColumn("opened", opened.cast("int"))
            .withColumn("passage", F.sum("opened").over(before.rowsBetween(
                Window.unboundedPreceding, Window.currentRow)))
            .groupBy("doc_id", "passage").agg(
                F.min("start").alias("start"), F.max("end").alias("end"),
                F.min_by("first", "start").alias("first"))
            .select("doc_id", "start", "end", F.col("first.doc_id").alias("first_doc_id"),
                    F.col("first.start").alias("first_start")))


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the spans of ``repeated_passages`` cut out of ``text``; all rows stay."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_without(t, s) for t, s in zip(texts, spans, strict=True)], dtype=object)

    spans = repeated_passages(docs, min_words).groupBy(F.col("doc_id").alias("cut_from")).agg(
        F.sort_array(F.flatten(F.collect_list(F.array("start", "end")))).alias("cut_spans"))
    return docs.join(spans, F.col("doc_id") == F.col("cut_from"), "left").select(
        *[cut("text", "cut_spans").alias(c) if c == "text" else F.col(c) for c in docs.columns])


def _without(text: str | None, bounds: np.ndarray | None) -> str | None:
    """A text without the spans between each pair of ascending bounds."""
    if text is None or bounds is None:
        return text
    edges = [0, *bounds, len(text)]
    return "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def document_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every passage of the documents that repeats an earlier one."""
    return repeated_passages(read_table(spark, tables, "documents"))

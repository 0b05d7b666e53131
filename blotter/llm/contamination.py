"""Finding benchmark items inside training documents."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import stage
from blotter.sources.tables import read_table

# The share of an item's own BM25 score that a passage must reach to be compared with it.
MIN_SCORE = 0.6
# The share of the question's runs of five words, and of the answer's words, that it must hold.
SHINGLE_WORDS = 5
MIN_QUESTION_OVERLAP = 0.8
MIN_ANSWER_OVERLAP = 0.5
# BM25's term saturation and length normalisation.
K1, B = 1.2, 0.75
# Postings per block; each block knows its highest impact.
BLOCK = 64
# Bytes of benchmark text that one index holds. More items are searched index by index, with the
# term statistics of the whole benchmark.
INDEX_BYTES = 32 << 20

# ASCII letters in lower case; what is neither a letter nor a digit separates words.
_LETTERS = bytes(ord(chr(c).lower()) if c > 127 or chr(c).isalnum() else 32 for c in range(128)) \
    + bytes(range(128, 256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8; only ASCII letters lose their case."""
    return text.encode("utf-8", "surrogatepass").translate(_LETTERS).split() if text else []


def _runs(words: list[bytes], length: int = SHINGLE_WORDS) -> set[tuple[bytes, ...]]:
    """All runs of ``length`` words."""
    return set(zip(*(words[i:] for i in range(length)), strict=False))


class Spread(NamedTuple):
    """A whole benchmark's items, their mean and greatest length, and how many hold each term."""
    items: int
    mean_words: float
    longest: int
    holding: dict[bytes, int]


class Postings(NamedTuple):
    items: list[int]
    impacts: list[float]
    block_max: list[float]
    highest: float


class Index:
    """An inverted index of items, with impacts as shares of each item's own BM25 score.

    An item's score against a passage is thus 1 when the passage holds all of its words. ``spread``
    is that of the whole benchmark where the index holds a part of it.
    """

    def __init__(self, items: list[tuple[int, str]], spread: Spread | None = None):
        self.ids = [i for i, _ in items]
        self.words = [words_of(text) for _, text in items]
        # The last sentence is the answer, what stands before it the question. Where that is
        # shorter than a run, the whole item is the question, and a shorter item is one run.
        last = [words_of(re.split(r"(?<=[.?!])\s+", text.strip())[-1]) for _, text in items]
        self.answer = [set(words) for words in last]
        self.run = [min(SHINGLE_WORDS, len(words)) for words in self.words]
        self.question = [_runs(w[:len(w) - len(a)] if len(w) - len(a) >= SHINGLE_WORDS else w, n)
                         for w, a, n in zip(self.words, last, self.run, strict=True)]
        counts = [Counter(w) for w in self.words]
        total, mean, self.longest, holding = spread or Spread(
            len(items), sum(map(len, self.words)) / max(1, len(items)),
            max(map(len, self.words), default=0), Counter(term for c in counts for term in c))
        found: dict[bytes, list[tuple[int, float]]] = defaultdict(list)
        for item, c in enumerate(counts):
            norm = K1 * (1 - B + B * len(self.words[item]) / (mean or 1))
            impact = {t: math.log1p((total - holding[t] + 0.5) / (holding[t] + 0.5))
                      * n * (K1 + 1) / (n + norm) for t, n in c.items()}
            own = sum(impact.values())
            for term, value in impact.items():
                found[term].append((item, value / own))
        self.terms = {term: k + 1 for k, term in enumerate(found)}
        self.postings = [Postings([], [], [], 0.0)] + [Postings(
            [i for i, _ in p], [v for _, v in p],
            [max(v for _, v in p[b:b + BLOCK]) for b in range(0, len(p), BLOCK)],
            max(v for _, v in p)) for p in found.values()]
        self._choose_essential()

    def _choose_essential(self) -> None:
        """Split each item's terms into common ones, worth up to half of ``MIN_SCORE`` together,
        and essential ones, of which a passage must then hold enough to make up the rest."""
        terms, items, impacts = (np.concatenate(x) if self.ids else np.empty(0, np.int64) for x in (
            [np.full(len(p.items), t) for t, p in enumerate(self.postings)],
            [np.array(p.items, np.int64) for p in self.postings],
            [np.array(p.impacts) for p in self.postings]))
        spread = np.bincount(terms, minlength=len(self.postings))
        order = np.lexsort((terms, -spread[terms], items))
        total = np.cumsum(impacts[order])
        first = np.searchsorted(items[order], items[order])
        common = np.empty(len(order), bool)
        common[order] = total - (total[first] - impacts[order][first]) <= MIN_SCORE / 2
        self.needed = MIN_SCORE - 1e-9 - np.bincount(items[common], impacts[common], len(self.ids))
        self.essential_items, self.essential_impacts = items[~common], impacts[~common]
        self.essential = np.searchsorted(terms[~common], np.arange(len(self.postings) + 1))

    def candidates(self, terms: np.ndarray) -> np.ndarray:
        """The passages of a text in which essential terms could lift an item to the score.

        Passage ``k`` starts at word ``k`` times the longest item and has twice its length.
        """
        first, count = self.essential[terms], np.diff(self.essential)[terms]
        hits = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        if not len(hits):
            return hits
        items, impacts = self.essential_items[hits], self.essential_impacts[hits]
        passage = np.repeat(np.arange(len(terms)) // self.longest, count)
        # A word lies in the passage that starts before it and in the one before that.
        keys, place = np.unique(np.concatenate([passage, np.maximum(passage - 1, 0)])
                                * len(self.ids) + np.tile(items, 2), return_inverse=True)
        enough = np.bincount(place, np.tile(impacts, 2)) >= self.needed[keys % len(self.ids)]
        return np.unique(keys[enough] // len(self.ids))

    def search(self, terms: list[int], least: float) -> Iterator[tuple[int, float]]:
        """All items that score at least ``least`` against a set of terms: block-max WAND.

        The lists stand at their next items, in order. The pivot is the first item that the
        highest impacts of the lists up to it could lift to ``least``. If the highest impacts of
        the blocks around it can't, all of them skip to where the first block ends.
        """
        lists = [[self.postings[t].items[0], 0, self.postings[t]] for t in terms]
        while lists:
            lists.sort(key=lambda x: x[0])
            bound, pivot = 0.0, None
            for k, (item, _, postings) in enumerate(lists):
                bound += postings.highest
                if bound >= least:
                    pivot = item
                    break
            if pivot is None:
                return
            while k + 1 < len(lists) and lists[k + 1][0] == pivot:
                k += 1
            ahead = lists[:k + 1]
            ends = len(self.ids)
            bound = 0.0
            for entry in ahead:
                at = _seek(entry[2].items, entry[1], pivot)
                if at < len(entry[2].items):
                    block = at // BLOCK
                    bound += entry[2].block_max[block]
                    ends = min(ends, entry[2].items[min(len(entry[2].items), (block + 1) * BLOCK) - 1])
            if bound < least:
                target = max(pivot, min(ends, lists[k + 1][0] - 1 if k + 1 < len(lists) else ends)) + 1
            else:
                score = sum(entry[2].impacts[at] for entry in ahead
                            if (at := _seek(entry[2].items, entry[1], pivot)) < len(entry[2].items)
                            and entry[2].items[at] == pivot)
                if score >= least:
                    yield pivot, score
                target = pivot + 1
            for entry in ahead:
                entry[1] = _seek(entry[2].items, entry[1], target)
                entry[0] = entry[2].items[entry[1]] if entry[1] < len(entry[2].items) else -1
            lists = [entry for entry in lists if entry[0] >= 0]

    def leaks(self, text: str | None) -> dict[int, tuple[float, float, float]]:
        """The items that a text holds, each with its best score and overlaps.

        The text is searched in passages of twice the longest item, each half over the next, so
        that any item lies whole in one.
        """
        words, found = words_of(text), {}
        if not words or not self.longest:
            return found
        terms = np.fromiter(map(self.terms.get, words, repeat(0)), np.int64, len(words))
        for start in (self.candidates(terms) * self.longest).tolist():
            stop = start + 2 * self.longest
            distinct = np.unique(terms[start:stop])
            distinct = distinct[distinct > 0]
            held, runs = set(words[start:stop]), {}
            for item, score in self.search(distinct.tolist(), MIN_SCORE):
                n = self.run[item]
                runs[n] = runs.get(n) or _runs(words[start:stop], n)
                question = _share(self.question[item], runs[n])
                answer = _share(self.answer[item], held)
                if question >= MIN_QUESTION_OVERLAP and answer >= MIN_ANSWER_OVERLAP:
                    found[item] = max(found.get(item, (0.0,)), (score, question, answer))
        return found


def _seek(items: list[int], at: int, target: int) -> int:
    """The first place from ``at`` on with ``target`` or a later item."""
    while at < len(items) and items[at] < target:
        at += 1
    return at


def _share(wanted: set, held: set) -> float:
    return len(wanted & held) / len(wanted) if wanted else 1.0


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark items that documents contain.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns are ignored. Returns one row per document and item: (``doc_id``, ``item_id``,
    ``score``, ``question_overlap``, ``answer_overlap``). Items without a word match nothing, nor
    do empty and NULL texts. Repeated items are found under each of their ids.
    """
    spark = docs.sparkSession
    words = F.udf(words_of, "array<binary>", useArrow=True)
    items = stage(benchmark.select("item_id", "text").filter("text IS NOT NULL").distinct()
                  .withColumn("words", words("text")), "benchmark-items")
    size, count, mean, longest = items.agg(F.sum(F.octet_length("text")), F.count("*"),
                                           F.avg(F.size("words")), F.max(F.size("words"))).first()
    holding = stage(items.select(F.explode(F.array_distinct("words")).alias("term"))
                    .groupBy("term").agg(F.count("*").alias("n")), "benchmark-terms")
    indexes = 1 + (size or 0) // INDEX_BYTES
    found = []
    for k in range(indexes):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(indexes)) == k)
        terms = holding.join(part.select(F.explode("words").alias("term")), "term", "left_semi")
        index = spark.sparkContext.broadcast(Index(
            sorted(map(tuple, part.select("item_id", "text").collect()), key=str),
            Spread(count, mean or 0.0, longest or 0, {bytes(r.term): r.n for r in terms.collect()})))

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame(
                    [(doc, index.value.ids[item], *scores)
                     for doc, text in zip(batch["doc_id"], batch["text"], strict=True)
                     for item, scores in index.value.leaks(text).items()],
                    columns=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        found.append(stage(docs.select("doc_id", "text").mapInPandas(
            search, "doc_id long, item_id long, score double, question_overlap double, "
                    "answer_overlap double"), "benchmark-matches"))
        # The matches are written, so neither the executors nor this program need the index again.
        index.destroy()
    return reduce(DataFrame.unionByName, found)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; all columns stay.

    Rows that repeat an id are one document and go together; rows without an id stay.
    """
    leaking = stage(contaminated(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(leaking, "doc_id", "left_anti").select(docs.columns)


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return contaminated(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))

"""Toxicity scores of documents from their most toxic passages."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.contamination import words_of
from blotter.session import stage
from blotter.sources.tables import read_table

# Labelled documents that the model learns from, at most; which ones, a hash of the id decides.
TRAINING_ROWS = 20_000
# Terms that the model keeps, at most: those that tell toxic from clean texts most surely.
MODEL_TERMS = 50_000
# Beginnings of words count as terms too, so inflected and compound words are recognised.
STEM_LENGTHS = (7, 6, 5, 4, 3)
# The weight of the prior in texts, and the standard errors that a term must lie above zero.
PRIOR_TEXTS = 50.0
MIN_SIGMAS = 4.0
# The log-odds of any word without a telling term: a passage may hold a good fifty of them for
# each telling one before it stops being stronger than its parts.
OTHER_WORD = -0.05
# Words from one occurrence of a word to the next that counts in full.
REPEAT_WORDS = 200
THRESHOLD = 0.3


class Passage(NamedTuple):
    first: int
    last: int
    score: float


def terms_of(word: str) -> list[str]:
    """A word and its beginnings, from the most to the least specific."""
    return [word, *(f"{word[:n]}*" for n in STEM_LENGTHS if len(word) > n)]


def toxic_passages(scores: np.ndarray, at: np.ndarray, other: float) -> list[Passage]:
    """All maximal-scoring runs of words, in one pass and linear time.

    ``scores`` belong to the words ``at``; every other word of the text scores ``other``, below
    zero. Each found run can't be lengthened or cut without losing score, and none overlap. A
    stack holds the runs so far with the totals before and behind them; a new run joins those
    that it continues upwards. Each run knows the last one before it that started lower, so the
    search for such a run skips all between them.
    """
    stack: list[tuple[float, float, int, int, int]] = []
    total, done = 0.0, 0
    for place, score in zip(at.tolist(), scores.tolist(), strict=True):
        left = total + other * (place - done)
        total, done = left + score, place + 1
        if score <= 0:
            continue
        low, first = left, place
        while True:
            k = len(stack) - 1
            while k >= 0 and stack[k][0] >= low:
                k = stack[k][4]
            if k < 0 or stack[k][1] >= total:
                stack.append((low, total, first, place, k))
                break
            low, first = stack[k][0], stack[k][2]
            del stack[k:]
    return [Passage(a, b, high - low) for low, high, a, b, _ in stack]


def without_repeats(words: list[bytes], scores: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The scores of words at the places ``at``, lower the shorter ago the same word stood there.

    A repeat right behind it counts nothing, one REPEAT_WORDS later in full. So saying a word again
    and again makes no passage stronger, and a later passage of the same words is as strong.
    """
    last: dict[bytes, int] = {}
    since = []
    for word, place in zip(words, at.tolist(), strict=True):
        since.append(place - last.get(word, -REPEAT_WORDS))
        last[word] = place
    return scores * np.minimum((np.array(since, float) - 1) / (REPEAT_WORDS - 1), 1)


class _Scores(dict):
    """The score of each word met so far; 0 stands for a word without a telling term."""

    def __init__(self, terms: dict[str, float]):
        super().__init__()
        self.terms = terms

    def __missing__(self, word: bytes) -> float:
        if len(self) > 500_000:
            self.clear()
        known = (self.terms.get(t) for t in terms_of(word.decode("utf-8", "replace")))
        self[word] = score = next((s for s in known if s is not None), 0.0)
        return score


def _smallest_run(texts: pd.Series) -> pd.Series:
    """The smallest hash of a text's runs of five words, which near copies mostly share."""
    return pd.Series([min((xxhash.xxh64_intdigest(b" ".join(run)) >> 1 for run in zip(
        *(words[i:] for i in range(min(5, len(words)))), strict=False)), default=0)
        for words in map(words_of, texts)], dtype="int64")


def training_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(``doc_id``, ``text``, ``toxic``) of the documents to learn from.

    One text stands for each group of near copies: the words of a text that was copied a thousand
    times say no more about toxicity than those of another.
    """
    known = labels.filter(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))) \
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id")).limit(TRAINING_ROWS)
    texts = docs.select("doc_id", "text").join(F.broadcast(stage(known, "toxicity-labels")), "doc_id")
    grouped = stage(texts.withColumn("run", F.pandas_udf(_smallest_run, "long")("text")),
                    "labelled-texts").groupBy("run").agg(
        F.min_by(F.struct("doc_id", "text", "toxic"), "doc_id").alias("one"))
    return stage(grouped.select("one.*"), "training-texts")


def learn_lexicon(docs: DataFrame) -> dict[str, float]:
    """Log-odds of the telling terms between toxic and clean texts, with a Dirichlet prior.

    ``docs`` has ``text`` and ``toxic``. A text counts once for each of its terms, so one that
    repeats a word says no more than any other. The prior gives a term its share of all texts,
    so a rare one needs more evidence.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = (Counter(), Counter())
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                words = {w.decode("utf-8", "replace") for w in words_of(text)}
                found[toxic].update({t for w in words for t in terms_of(w)})
            for toxic, terms in enumerate(found):
                yield pd.DataFrame({"term": list(terms), "toxic": toxic, "n": list(terms.values())})

    toxic, clean = (x or 0 for x in docs.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first())
    if not toxic or not clean:
        return {}
    counts = docs.select("text", "toxic").mapInPandas(count, "term string, toxic int, n long") \
        .groupBy("term").agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("t"),
                             F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("c"))
    prior = PRIOR_TEXTS * (F.col("t") + F.col("c")) / (toxic + clean)

    def log_odds(n: Column, of: int) -> Column:
        return F.log((n + prior) / (of + PRIOR_TEXTS + 1 - n - prior))

    odds = log_odds(F.col("t"), toxic) - log_odds(F.col("c"), clean)
    sigmas = odds / F.sqrt(1 / (F.col("t") + prior) + 1 / (F.col("c") + prior))
    telling = counts.select("term", odds.alias("odds"), sigmas.alias("sigmas")) \
        .filter(F.col("sigmas") > MIN_SIGMAS).orderBy(F.desc("sigmas"), "term").limit(MODEL_TERMS)
    return {r.term: r.odds for r in telling.collect()}


def strongest_passages(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """Per row ``doc_id``, ``n_words``, and the ``best`` score and ``passages`` of its text.

    ``passages`` holds the runs of words whose log-odds exceed what the best of as many random
    places reaches, the logarithm of the text's length, as (first word, last word, score).
    """
    model = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("n_words long, best double, passages array<struct<first:int,last:int,score:double>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        scores, rows = _Scores(model.value), []
        for text in texts:
            words = words_of(text)
            values = np.fromiter(map(scores.__getitem__, words), np.float64, len(words))
            at = np.flatnonzero(values)
            least = math.log(len(words) + 1)
            found = toxic_passages(without_repeats([words[i] for i in at], values[at], at), at, OTHER_WORD)
            rows.append((len(words), max((p.score for p in found), default=0.0),
                         [p._asdict() for p in found if p.score > least]))
        return pd.DataFrame(rows, columns=["n_words", "best", "passages"])

    return docs.select("doc_id", scan("text").alias("s")).select("doc_id", "s.*")


class Calibration(NamedTuple):
    """The extreme-value law of clean texts' best passages, and the odds that follow from it."""

    place: float
    scale: float
    intercept: float
    slope: float


def surprise(best: Column, n_words: Column, place: float, scale: float) -> Column:
    """How far a best passage exceeds what chance gives a clean text of that length.

    The best score of ``n`` words follows a Gumbel law that moves with the logarithm of ``n``.
    """
    return (best - place) / scale - F.log(n_words + F.lit(1.0))


def calibrate(scored: DataFrame) -> Calibration:
    """Fit the law to clean rows and a logistic curve to all; needs ``toxic`` besides the scores."""
    clean = scored.filter("toxic = 0").agg(
        F.stddev("best"), F.avg("best"), F.avg(F.log(F.col("n_words") + 1.0))).first()
    scale = max((clean[0] or 0.0) * math.sqrt(6) / math.pi, 0.25)
    place = (clean[1] or 0.0) - scale * (0.5772 + (clean[2] or 0.0))
    x = F.round(surprise(F.col("best"), F.col("n_words"), place, scale), 1)
    bins = np.array([tuple(r) for r in scored.groupBy(F.greatest(F.lit(-30.0), F.least(x, F.lit(30.0))))
                     .agg(F.sum("toxic"), F.count("*")).collect()], float).reshape(-1, 3)
    at, hits, rows = np.clip(bins[:, 0], -30, 30), bins[:, 1], bins[:, 2]
    design, weights = np.stack([np.ones(len(at)), at], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ weights))
        slope = design.T @ (hits - rows * p) - 1e-2 * weights
        curve = (design * (rows * p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return Calibration(place, scale, *weights.tolist())


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The probability that each document is toxic, with its toxic passages.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or NULL for
    unknown). Only ``text`` enters a score. The model learns from at most ``TRAINING_ROWS``
    labelled documents outside ``held_out``. Empty and NULL texts score as texts without a
    telling word do; without labels of both kinds every score is the same.
    """
    training = training_texts(docs, labels)
    scored = stage(strongest_passages(docs, learn_lexicon(training)), "toxic-passages")
    fitted = calibrate(scored.join(F.broadcast(training.select("doc_id", "toxic")), "doc_id"))
    odds = fitted.intercept + fitted.slope * F.greatest(F.lit(-30.0), F.least(F.lit(30.0), surprise(
        F.col("best"), F.col("n_words"), fitted.place, fitted.scale)))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                         (1 / (1 + F.exp(-odds))).alias("score"), "passages")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity score, prediction and toxic passages."""
    scored = score_toxicity(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
    return scored.select("doc_id", "held_out", "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "passages")

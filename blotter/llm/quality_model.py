"""A factorisation machine that learns from labelled documents which texts are of good quality.

It weighs hashed words, statistics of a text's structure and metadata, and the interaction of every
pair of them: a word that is harmless in prose may tell a menu in a text of short lines. The weight
of a pair is the product of two short vectors, so the sum over all pairs is half the square of the
summed vectors less half the sum of their squares, which takes time linear in the number of features.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import stage
from blotter.sources.tables import read_table

# Slots that features are hashed to, and the length of their vectors.
SLOTS, RANK = 1 << 15, 8
# Labelled documents that the model learns from, at most; which ones, a hash of the id decides.
TRAINING_ROWS = 20_000
# Shards of the training rows that learn side by side, and how often their models are averaged.
SHARDS, ROUNDS = 6, 12
BATCH_ROWS, STEP, DECAY = 32, 0.1, 1e-5
# Texts whose features are held in memory together.
TEXTS_AT_ONCE = 200
# The weight of a text's structure and metadata, each, against all its words together.
FACT_WEIGHT = 0.5
THRESHOLD = 0.3

# Kinds of bytes whose share describes a text.
KINDS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "space": b" \t", "line": b"\n",
         "stop": b".,;:?", "sign": b"!#$%&*+/<=>@\\^_|~", "bracket": b"()[]{}'\"`-", "other": bytes(range(128, 256))}
_KIND = np.zeros((256, len(KINDS)))
for _i, _bytes in enumerate(KINDS.values()):
    _KIND[list(_bytes), _i] = 1


class Features(NamedTuple):
    """Feature slots and values of some texts; those of text ``i`` begin at ``starts[i]``."""

    starts: np.ndarray
    slots: np.ndarray
    values: np.ndarray


class _Slots(dict):
    """The slot of each feature met so far."""

    def __missing__(self, feature: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[feature] = slot = xxhash.xxh64_intdigest(feature) % SLOTS
        return slot


def structure(raw: bytes, words: list[bytes]) -> list[bytes]:
    """A text's structure as features: the sizes and shares that describe it, in steps."""
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _KIND / (len(raw) + 1)
    lines = raw.split(b"\n")
    parts = [*np.sqrt(shares), len(set(words)) / (len(words) + 1), len(set(lines)) / len(lines)]
    sizes = [len(words), len(raw) / (len(words) + 1), len(words) / len(lines)]
    return [b"share %d %d" % (i, round(10 * x)) for i, x in enumerate(parts)] \
        + [b"size %d %d" % (i, round(2 * np.log2(x + 1))) for i, x in enumerate(sizes)]


def features_of(texts: Sequence[str | None], metadata: Sequence[Sequence[str | None]], slots: _Slots) -> Features:
    """The features of each text; ``metadata`` holds as many values for each."""
    sizes, found, values = [], [], []
    for text, facts in zip(texts, metadata, strict=True):
        raw = (text or "").encode()
        words = raw.lower().split()
        counts = Counter(map(slots.__getitem__, words))
        weights = np.log1p(np.fromiter(counts.values(), float, len(counts)))
        given = structure(raw, words) + [f"fact {i} {x}".encode() for i, x in enumerate(facts)]
        sizes.append(len(counts) + len(given))
        found += [*counts, *map(slots.__getitem__, given)]
        values += [weights / max(1.0, np.sqrt(weights @ weights)), np.full(len(given), FACT_WEIGHT)]
    return Features(np.cumsum([0, *sizes])[:-1], np.array(found, np.int64),
                    np.concatenate(values) if values else np.empty(0))


class Machine(NamedTuple):
    """A bias, and a row for each slot: its own weight, then its vector."""

    bias: float
    weights: np.ndarray

    def odds(self, x: Features) -> tuple[np.ndarray, np.ndarray]:
        """The log-odds of label 1 for each text, and its summed vectors."""
        scaled = self.weights[x.slots] * x.values[:, None]
        sums = np.add.reduceat(scaled, x.starts) if len(x.starts) else np.empty((0, RANK + 1))
        squares = np.add.reduceat(scaled[:, 1:] ** 2, x.starts) if len(x.starts) else np.empty((0, RANK))
        return self.bias + sums[:, 0] + (sums[:, 1:] ** 2 - squares).sum(axis=1) / 2, sums[:, 1:]

    def score(self, x: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.odds(x)[0], -30, 30)))


def learn(machine: Machine, seen: np.ndarray, x: Features, labels: np.ndarray) -> Machine:
    """One gradient step on some texts. ``seen`` sums up each weight's squared gradients, by which
    its steps shrink, and is updated in place."""
    _, sums = machine.odds(x)
    error = machine.score(x) - labels
    row = np.repeat(np.arange(len(labels)), np.diff(x.starts, append=len(x.slots)))
    own = machine.weights[x.slots]
    slope = np.empty_like(own)
    slope[:, 0] = x.values
    slope[:, 1:] = x.values[:, None] * (sums[row] - own[:, 1:] * x.values[:, None])
    slope *= error[row, None] / len(labels)
    order = np.argsort(x.slots, kind="stable")
    first = np.flatnonzero(np.diff(x.slots[order], prepend=-1))
    slots, total = x.slots[order[first]], np.add.reduceat(slope[order], first)
    total += DECAY * machine.weights[slots]
    seen[slots] += total ** 2
    machine.weights[slots] -= STEP * total / np.sqrt(seen[slots] + 1e-8)
    return machine._replace(bias=machine.bias - STEP * float(error.mean()))


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The text, ``facts`` and ``label`` of the documents to learn from, each text once."""
    known = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))) \
        .groupBy("doc_id").agg(F.max("quality").cast("int").alias("label")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    found = docs.join(F.broadcast(stage(known, "quality-labels")), "doc_id")
    once = found.groupBy(F.xxhash64("text").alias("digest")).agg(
        F.min_by(F.struct("text", "facts", "label"), "doc_id").alias("one"))
    return once.select("digest", "one.*")


def fit(training: DataFrame) -> Machine:
    """Learn from ``text``, ``facts`` and ``label``, in shards dealt by ``digest``.

    Every round, each shard goes once through its texts, starting from the average of all shards'
    models. A shard keeps no more than a batch of texts in memory.
    """
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots = _Slots()
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[at:at + TEXTS_AT_ONCE]
                x = features_of(part["text"], part["facts"], slots)
                yield pd.DataFrame({"slots": np.split(x.slots, x.starts[1:]), "values": np.split(
                    x.values, x.starts[1:]), "label": part["label"].array})

    dealt = training.repartition(SHARDS, "digest").sortWithinPartitions("digest").select("text", "facts", "label")
    rows = stage(dealt.mapInPandas(extract, "slots array<int>, values array<double>, label int"), "quality-features")
    start = np.random.default_rng(1).normal(0, 0.05, (SLOTS, RANK + 1))
    start[:, 0] = 0
    machine, seen = Machine(0.0, start), np.zeros_like(start)
    for _ in range(ROUNDS):
        shared = rows.sparkSession.sparkContext.broadcast((machine, seen))

        def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            model, squares = shared.value
            model, squares = model._replace(weights=model.weights.copy()), squares.copy()
            n = 0
            for batch in batches:
                for at in range(0, len(batch), BATCH_ROWS):
                    part = batch.iloc[at:at + BATCH_ROWS]
                    sizes = part["slots"].str.len().to_numpy()
                    x = Features(np.cumsum(sizes) - sizes, np.concatenate(part["slots"].tolist()),
                                 np.concatenate(part["values"].tolist()))
                    model = learn(model, squares, x, part["label"].to_numpy(float))
                n += len(batch)
            if n:
                yield pd.DataFrame({"n": [n], "bias": [model.bias], "weights": [
                    model.weights.astype(np.float32).tobytes()], "seen": [squares.astype(np.float32).tobytes()]})

        shards = rows.mapInPandas(
            train, "n long, bias double, weights binary, seen binary").collect()
        if shards:
            part = np.array([s.n for s in shards], float) / sum(s.n for s in shards)
            weights, seen = (sum(p * np.frombuffer(s[c], np.float32).reshape(start.shape).astype(float)
                                 for p, s in zip(part, shards, strict=True)) for c in ("weights", "seen"))
            machine = Machine(float(part @ [s.bias for s in shards]), weights)
        shared.unpersist()
    return machine


def with_facts(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    """``doc_id``, ``text``, and ``facts``: the metadata columns as text, numbers in powers of two."""
    def fact(name: str) -> Column:
        kind = docs.schema[name].dataType.typeName()
        value = F.col(f"`{name}`")
        return (F.round(F.log2(F.abs(value) + 1)) if kind in (
            "byte", "short", "integer", "long", "float", "double", "decimal") else value).cast("string")

    return docs.select("doc_id", "text", F.array(*map(fact, metadata)).cast("array<string>").alias("facts"))


def score_quality(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = ()) -> DataFrame:
    """The probability that each document is of good quality, as ``labels`` marks it.

    ``docs`` has ``doc_id``, ``text`` and the ``metadata`` columns, which enter the score as the
    text does; other columns are ignored. ``labels`` has ``doc_id`` and ``quality`` (0, 1 or NULL
    for unknown). The model learns from at most ``TRAINING_ROWS`` labelled documents outside
    ``held_out``. NULL texts score as empty ones. Without labels every score is about a half.
    """
    rows = with_facts(docs, metadata)
    shared = docs.sparkSession.sparkContext.broadcast(fit(training_texts(rows, labels)))

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        slots = _Slots()
        for texts, facts in batches:
            parts = (slice(at, at + TEXTS_AT_ONCE) for at in range(0, len(texts), TEXTS_AT_ONCE))
            found = [shared.value.score(features_of(texts[p], facts[p], slots)) for p in parts]
            yield pd.Series(np.concatenate(found) if found else np.empty(0))

    return rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text", "facts").alias("score"))


def document_quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's quality score and prediction."""
    scored = score_quality(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"), ["n_chars"])
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

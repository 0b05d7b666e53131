"""The factorisation machine against sums over all pairs and on held-out labels, with made-up texts."""

import random

import numpy as np
import pytest

from blotter.llm import quality_model as model


def test_scores_equal_the_sum_over_all_pairs():
    rng = np.random.default_rng(4)
    machine = model.Machine(0.3, rng.normal(0, 0.5, (model.SLOTS, model.RANK + 1)))
    texts = ["some words and some more", "", None, "One.\n\nTwo!", "x " * 5000]
    x = model.features_of(texts, [["a"], [None], ["b"], ["a"], ["a"]], model._Slots())
    ends = np.append(x.starts[1:], len(x.slots))
    for odds, a, b in zip(machine.odds(x)[0], x.starts, ends, strict=True):
        own, value = machine.weights[x.slots[a:b]], x.values[a:b]
        pairs = sum(own[i, 1:] @ own[j, 1:] * value[i] * value[j] for i in range(b - a) for j in range(i))
        assert odds == pytest.approx(0.3 + own[:, 0] @ value + pairs)


def test_steps_follow_the_slope_of_the_loss(monkeypatch):
    monkeypatch.setattr(model, "DECAY", 0.0)
    rng = np.random.default_rng(5)
    machine = model.Machine(0.0, rng.normal(0, 0.3, (model.SLOTS, model.RANK + 1)))
    x, labels = model.features_of(["a b c", "b c d"], [[], []], model._Slots()), np.array([1.0, 0.0])

    def loss(weights):
        p = machine._replace(weights=weights).score(x)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    seen, slot = np.zeros_like(machine.weights), x.slots[0]
    model.learn(machine._replace(weights=machine.weights.copy()), seen, x, labels)
    for k in range(model.RANK + 1):
        moved = machine.weights.copy()
        moved[slot, k] += 1e-6
        assert seen[slot, k] ** 0.5 == pytest.approx(abs(loss(moved) - loss(machine.weights)) / 1e-6, abs=1e-5)


def test_quality_is_learned_from_labels(spark):
    random.seed(6)
    names = ["".join(random.choices("abcdefgh", k=5)) for _ in range(200)]
    rows, marks = [], []
    for i in range(1000):
        words = random.choices(names, k=40)
        rows.append((i, " ".join(words) + "." if i % 3 else " | ".join(words[:20]) + "\n", "t", 1))
        marks.append((i, int(i % 3 > 0), 0))
    rows += [(5000, None, None, None), (5001, "", "t", 1), (None, "a b", "t", 1), rows[7]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string, n_chars int")
    labels = spark.createDataFrame([*marks, (1, None, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    found = model.score_quality(docs, labels, ["n_chars"]).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.held_out and r.doc_id < 5000]
    right = sum((r.score >= model.THRESHOLD) == (r.doc_id % 3 > 0) for r in held)
    assert len(held) > 100 and right >= 0.97 * len(held)
    assert model.score_quality(docs, labels.limit(0)).count() == len(rows)
    assert model.score_quality(docs.limit(0), labels).count() == 0

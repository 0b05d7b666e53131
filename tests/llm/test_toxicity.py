"""Toxic passages whose words also stand elsewhere in the text, with made-up words."""

import random

import numpy as np
import pytest

from blotter.llm import toxicity

LEXICON = {f"vile{c}": 4.0 for c in "abcde"}


def passages(spark, words):
    row = toxicity.strongest_passages(spark.createDataFrame(
        [(1, " ".join(words))], "doc_id long, text string"), LEXICON).first()
    return row.best, [(p.first, p.last) for p in row.passages]


def test_words_met_before_still_make_a_passage(spark):
    text = ["plain"] * 3000
    for i, word in enumerate(LEXICON):
        text[i * 300] = word
    text[2000:2005] = text[2600:2605] = list(LEXICON)
    assert passages(spark, text) == (pytest.approx(20), [(2000, 2004), (2600, 2604)])


def test_a_repeated_word_counts_less_in_a_passage(spark):
    # Each repeat follows two words later, and so counts a small part of its score.
    best, found = passages(spark, ["vilea", "vileb"] * 20)
    assert best == pytest.approx(8 + 38 * 4 / 199) and found == [(0, 39)]
    fresh, _ = passages(spark, list(LEXICON))
    assert fresh > best


def test_passages_equal_brute_force():
    """A run is maximal if every part that starts or ends it scores above zero, and no longer run does."""
    random.seed(2)
    for _ in range(300):
        n = 40
        scores = np.array([random.choice([1.0, 2.5, 0.25]) if random.random() < 0.4 else -0.6180339887 for _ in range(n)])
        sums = np.concatenate([[0], np.cumsum(scores)])
        whole = [(a, b) for a in range(n) for b in range(a + 1, n + 1)
                 if all(sums[a] < sums[i] for i in range(a + 1, b + 1)) and all(sums[i] < sums[b] for i in range(a, b))]
        want = [(a, b - 1) for a, b in whole
                if not any((c, d) != (a, b) and c <= a and b <= d for c, d in whole)]
        at = np.flatnonzero(scores > 0)
        found = toxicity.toxic_passages(scores[at], at, -0.6180339887)
        assert [(p.first, p.last) for p in found] == want
        assert [p.score for p in found] == pytest.approx([sums[b + 1] - sums[a] for a, b in want])


def test_repeats_count_by_distance():
    words, at = [b"a", b"b", b"a", b"a"], np.array([0, 1, 100, 101])
    found = toxicity.without_repeats(words, np.full(4, 2.0), at)
    assert found == pytest.approx([2, 2, 2 * 99 / 199, 0])

"""Runs of periodic words against brute force, on made-up sequences."""

import random

import numpy as np
import pytest

from blotter.llm import periodicity
from blotter.llm.periodicity import MIN_LENGTH


def brute(words, least=2):
    """Every stretch with a period that can't be extended, of the smallest period that it has."""
    n, found = len(words), {}
    for p in range(1, n // 2 + 1):
        start = 0
        for i in range(p, n + 1):
            if i == n or words[i] != words[i - p]:
                if i - start >= max(2 * p, least):
                    found.setdefault((start, i - start), p)
                start = i - p + 1
    return sorted((s, length, p) for (s, length), p in found.items())


def sequences():
    random.seed(3)
    for n in (0, 1, 2, 11, 12, 13, 24, 40, 90):
        for letters in (1, 2, 3, 8):
            for _ in range(12):
                words = random.choices("abcdefgh"[:letters], k=n)
                yield words
                p = random.randint(1, max(1, n // 2))
                yield [str(i) for i in range(9)] + [words[i % p] for i in range(n)] + words
    a, b = ["a"], ["a", "b"]
    for _ in range(9):
        a, b = b, b + a
    yield b


def test_all_runs_equal_brute_force():
    for words in sequences():
        numbers = np.array([ord(w[0]) for w in words], np.int64)
        assert [tuple(r) for r in periodicity.periodic_runs(numbers).tolist()] == brute(numbers.tolist())


def test_long_runs_equal_brute_force():
    for words in sequences():
        assert [tuple(r) for r in periodicity.find_runs(words)] == brute(words, MIN_LENGTH)


def test_repeated_stretches_collapse(spark):
    song = "la li lu " * 5
    rows = [(1, f"one {song}two"), (2, None), (3, ""), (4, " \n\t"), (5, "a\x0bb c"), (1, f"one {song}two"),
            (None, "x " * 30_000)]
    docs = spark.createDataFrame([(*r, "z") for r in rows], "doc_id long, text string, runs string")
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed)
             for r in periodicity.repeating_stretches(docs).collect()]
    assert found == [(1, [(1, 15, 3)], "one la li lu two"), (2, [], ""), (3, [], ""), (4, [], ""),
                     (5, [], "a b c"), (1, [(1, 15, 3)], "one la li lu two"), (None, [(0, 30_000, 1)], "x")]
    assert periodicity.repeating_stretches(docs.limit(0)).count() == 0


@pytest.mark.parametrize("words", ["a b", "a " * 11, "a b c d e f " + "a b c d e g"])
def test_short_runs_are_ordinary_language(words):
    assert periodicity.find_runs(words.split()) == []

"""Stretches of a text that repeat themselves: runs of words with a period.

A run is a stretch of words in which every word equals the one a period later, that holds the period
at least twice and that neither neighbour continues. Every run contains a Lyndon word as long as its
period, under the order of words or under its reverse, so the longest Lyndon words at each place
yield all candidates. Each is extended both ways by the longest common extension of two places,
which suffix trees of the words and of their reversal answer in constant time.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words are what lies between these characters.
WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Runs of fewer words are ordinary language.
MIN_LENGTH = 12
# Each word of a run of MIN_LENGTH words lies in so many neighbouring words that the text repeats.
GRAM = MIN_LENGTH // 2


class Run(NamedTuple):
    start: int
    length: int
    period: int


class SuffixTree:
    """Ukkonen's suffix tree of whole numbers from 1, built online in linear time.

    ``ends`` are the sequence's numbers with a 0 appended, which ends every suffix inside the tree.
    Edges lie in one dictionary by node and first number.
    """

    def __init__(self, numbers: list[int]):
        self.ends = ends = [*numbers, 0]
        self.wide = wide = max(ends) + 1
        n = len(ends)
        # Node 0 is the root. An edge into a node reads the numbers from ``first`` up to ``stop``.
        self.first, self.stop, link, self.edges = [0], [0], [0], {}
        first, stop, edges = self.first, self.stop, self.edges
        node, edge, length, waiting = 0, 0, 0, 0
        for i, number in enumerate(ends):
            waiting, inner = waiting + 1, 0
            while waiting:
                if not length:
                    edge = i
                key = node * wide + ends[edge]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(first)
                    first.append(i)
                    stop.append(n)
                    link.append(0)
                    if inner:
                        link[inner] = node
                        inner = 0
                else:
                    at = first[child]
                    size = min(stop[child], i + 1) - at
                    if length >= size:
                        edge, length, node = edge + size, length - size, child
                        continue
                    if ends[at + length] == number:
                        length += 1
                        if inner:
                            link[inner] = node
                        break
                    split = len(first)
                    first += (at, i)
                    stop += (at + length, n)
                    link += (0, 0)
                    edges[key] = split
                    first[child] = at + length
                    edges[split * wide + ends[at + length]] = child
                    edges[split * wide + number] = split + 1
                    if inner:
                        link[inner] = split
                    inner = split
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1

    def tour(self, descending: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes in the order of an Euler tour, and the depth at which each leaves its
        predecessor: that of the shallowest node between the two, their lowest common ancestor.

        ``descending`` reverses the order of numbers, but an ended suffix still comes first.
        """
        keys = np.fromiter(self.edges, np.int64, len(self.edges))
        children = np.fromiter(self.edges.values(), np.int64, len(self.edges))
        parent, number = np.divmod(keys, self.wide)
        if descending:
            number = np.where(number, self.wide - number, 0)
        order = np.argsort(parent * self.wide + number)
        starts = np.searchsorted(parent[order], np.arange(len(self.first) + 1)).tolist()
        children, sizes = children[order].tolist(), (np.array(self.stop) - self.first).tolist()
        n, suffixes, shared = len(self.ends), [], []
        stack = [(0, 0, 0)]
        while stack:
            node, depth, left = stack.pop()
            depth += sizes[node]
            a, b = starts[node], starts[node + 1]
            if a == b:
                suffixes.append(n - depth)
                shared.append(left)
                continue
            stack += [(child, depth, depth) for child in children[b - 1:a:-1]]
            stack.append((children[a], depth, left))
        return np.array(suffixes), np.array(shared)


class CommonExtension:
    """How far the suffixes from two places agree, for many pairs at once."""

    def __init__(self, suffixes: np.ndarray, shared: np.ndarray):
        self.rank = _inverse(suffixes)
        self.levels = [shared.astype(np.int32)]
        while 2 << len(self.levels) - 1 <= len(shared):
            half, last = 1 << len(self.levels) - 1, self.levels[-1]
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """For places ``i`` and ``j``, different in each pair."""
        a, b = self.rank[i], self.rank[j]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level).tolist():
            of, table = np.flatnonzero(level == k), self.levels[k]
            found[of] = np.minimum(table[low[of]], table[high[of] - (1 << k)])
        return found


def _inverse(order: np.ndarray) -> np.ndarray:
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return place


def _lyndon_ends(rank: np.ndarray) -> np.ndarray:
    """Where the longest Lyndon word from each place ends: at the next suffix of a lower rank."""
    ranks = rank.tolist()
    ends, stack = [0] * len(ranks), []
    for i, r in enumerate(ranks):
        while stack and ranks[stack[-1]] > r:
            ends[stack.pop()] = i
        stack.append(i)
    return np.array(ends[:-1])


def periodic_runs(numbers: np.ndarray) -> np.ndarray:
    """All runs of a sequence of whole numbers from 1, as rows (start, length, period), sorted."""
    n = len(numbers)
    if n < 2:
        return np.empty((0, 3), np.int64)
    tree = SuffixTree(numbers.tolist())
    suffixes, shared = tree.tour()
    forward = CommonExtension(suffixes, shared)
    ends = np.concatenate([_lyndon_ends(forward.rank), _lyndon_ends(_inverse(tree.tour(descending=True)[0]))])
    del tree
    backward = CommonExtension(*SuffixTree(numbers[::-1].tolist()).tour())
    start = np.tile(np.arange(n), 2)
    # The reversal has place i at n - 1 - i; what lies before i starts there at n - i.
    after, before = forward(start, ends), backward(n - start, n - ends)
    period = ends - start
    found = np.stack([start - before, before + period + after, period], axis=1)
    return np.unique(found[found[:, 1] >= 2 * found[:, 2]], axis=0)


def _stretches(numbers: np.ndarray) -> list[tuple[int, int]]:
    """The parts of a sequence that can hold runs of MIN_LENGTH, which is few in ordinary texts.

    A run of at least MIN_LENGTH consists of runs of GRAM neighbours that the sequence holds twice:
    its first and last ones do, a period apart, and so does any between them that lies in one period.
    """
    if len(numbers) < MIN_LENGTH:
        return []
    with np.errstate(over="ignore"):
        mixed = numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        hashed = np.zeros(len(numbers) - GRAM + 1, np.uint64)
        for k in range(GRAM):
            hashed = (hashed ^ hashed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) \
                + mixed[k:k + len(hashed)]
    order = np.argsort(hashed)
    same = hashed[order[1:]] == hashed[order[:-1]]
    if not same.any():
        return []
    covered = np.zeros(len(numbers) + 1, np.int64)
    again = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    np.add.at(covered, again, 1)
    np.add.at(covered, again + GRAM, -1)
    edges = np.flatnonzero(np.diff(np.cumsum(covered[:-1]) > 0, prepend=False, append=False))
    return [(a, b) for a, b in edges.reshape(-1, 2).tolist() if b - a >= MIN_LENGTH]


def find_runs(words: list[str]) -> list[Run]:
    """The runs of at least MIN_LENGTH words, by start, then period."""
    ids: dict[str, int] = {}
    numbers = np.fromiter((ids.setdefault(w, len(ids) + 1) for w in words), np.int64, len(words))
    found, parts = [], [(0, len(numbers))]
    while parts:
        a, b = parts.pop()
        inner = _stretches(numbers[a:b])
        if inner != [(0, b - a)]:
            parts += [(a + x, a + y) for x, y in inner]
            continue
        runs = periodic_runs(np.unique(numbers[a:b], return_inverse=True)[1] + 1)
        found += [Run(a + start, n, p) for start, n, p in runs.tolist() if n >= MIN_LENGTH]
    return sorted(found, key=lambda r: (r.start, r.period))


def collapse(words: list[str], runs: list[Run]) -> str:
    """The words joined by spaces, of each run only the first period."""
    dropped = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        dropped[run.start + run.period] += 1
        dropped[run.start + run.length] -= 1
    return " ".join([w for w, d in zip(words, np.cumsum(dropped).tolist(), strict=False) if not d])


def repeating_stretches(docs: DataFrame) -> DataFrame:
    """Each row's ``runs`` (start, length, period; in words from 0) and its ``collapsed`` text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``runs`` holds those of at
    least MIN_LENGTH words, sorted by start and period; ``collapsed`` keeps the first period of
    each and joins the words by single spaces. NULL, empty and blank texts have no runs and an
    empty ``collapsed``.
    """
    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = WORD.findall(text or "")
            runs = find_runs(words)
            rows.append(([r._asdict() for r in runs], collapse(words, runs)))
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    return docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")

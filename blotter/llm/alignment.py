"""Alignment of the tokens that two tokenizers make of the same texts.

Knowledge moves between models with different vocabularies along tokens that cover the same bytes.
Both token sequences of a text are incidence matrices over its bytes. Their product links each
token with those it overlaps; the links fall into groups, cut where both sequences end a token, and
the product of the group incidences links all tokens of a group. How many documents of the corpus
hold a linked pair of ids tells the usual partners of an id from chance ones.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.session import stage
from blotter.sources.tables import read_table

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Characters that are aligned at once, and those whose documents share one list of id pairs. Both
# bound a task's memory; only a longer single text exceeds them.
CHARS_AT_ONCE, CHARS_IN_BLOCK = 1_000_000, 8_000_000
# Words whose pieces a task keeps, at most, and their length.
KNOWN_WORDS, KNOWN_LENGTH = 300_000, 40
# Products that a matrix multiplication expands at once.
PRODUCTS_AT_ONCE = 8_000_000
# How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_WORD = re.compile(r" +[^ ]*")


class Rows(NamedTuple):
    """A sparse matrix in compressed rows: those of row ``i`` are ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def gathered(cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int,
                 width: int) -> Rows:
        """The matrix with these entries; those at the same place add up."""
        place = rows * width + columns
        step = np.diff(place, prepend=-1)
        if len(place) and step.min() < 0:
            order = np.argsort(place, kind="stable")
            rows, columns, values = rows[order], columns[order], values[order]
            step = np.diff(place[order], prepend=-1)
        first = np.flatnonzero(step)
        rows, columns = rows[first], columns[first]
        return cls(np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=height))]), columns,
                   np.add.reduceat(values, first) if len(first) else values, width)

    def row_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Rows:
        return Rows.gathered(self.columns, self.row_numbers(), self.values, self.width, len(self.starts) - 1)

    def times(self, other: Rows) -> Rows:
        """Gustavson's product: row ``i`` is the sum of the rows of ``other`` that row ``i`` names,
        each times the value that names it. Rows are taken in blocks of bounded size."""
        sizes = np.diff(other.starts)[self.columns]
        work = np.concatenate([[0], np.cumsum(sizes)])[self.starts]
        blocks, at = [], 0
        while at < len(self.starts) - 1:
            to = max(at + 1, int(np.searchsorted(work, work[at] + PRODUCTS_AT_ONCE, "right")) - 1)
            part = slice(self.starts[at], self.starts[to])
            named, size = self.columns[part], sizes[part]
            ends = np.cumsum(size)
            taken = np.arange(ends[-1] if len(ends) else 0) + np.repeat(other.starts[named] - ends + size, size)
            row = np.repeat(np.repeat(np.arange(to - at), np.diff(self.starts[at:to + 1])), size)
            blocks.append(Rows.gathered(row, other.columns[taken],
                                        np.repeat(self.values[part], size) * other.values[taken],
                                        to - at, other.width))
            at = to
        if not blocks:
            return Rows(np.zeros(1, np.int64), np.empty(0, np.int64), np.empty(0, np.int64), other.width)
        counts = np.concatenate([np.diff(b.starts) for b in blocks])
        return Rows(np.concatenate([[0], np.cumsum(counts)]), np.concatenate([b.columns for b in blocks]),
                    np.concatenate([b.values for b in blocks]), other.width)


class ByteTokens:
    """A byte-level vocabulary in the tokenizers library's JSON format. Its ids grow in the order
    of the merges, so they rank them; special tokens are plain text."""

    def __init__(self, content: str):
        # The format writes the bytes that don't print as the characters from 256 on.
        printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in set(printed)]
        byte = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(map(byte.__getitem__, token)): i
                 for token, i in json.loads(content)["model"]["vocab"].items()}
        self.bytes = [b""] * (1 + max(ranks.values()))
        for token, i in ranks.items():
            self.bytes[i] = token
        if not all(bytes([b]) in ranks for b in range(256)):
            raise ValueError("the vocabulary lacks some bytes")
        self.model = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.model.encode_ordinary(" " + text) for text in texts]


class PieceTokens:
    """A SentencePiece BPE model that puts a space before each text itself.

    No piece of such a model reaches over the start of a word, so each word of a text has the pieces
    that it has alone, and those of common words are kept.
    """

    def __init__(self, content: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.known: dict[str, list[int]] = {}
        self.space = [self.model.piece_to_id("▁")]
        ids = range(self.model.get_piece_size())
        self.bytes = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else
                      piece.replace("▁", " ").encode() for i, piece in zip(ids, map(self.model.id_to_piece, ids))]

        if any(b" " in piece.lstrip(b" ") for piece in self.bytes):
            raise ValueError("a piece of the model reaches over the start of a word")

    def encode(self, texts: list[str]) -> list[list[int]]:
        split = [_WORD.findall(" " + text) if text else [] for text in texts]
        new = list(set(chain.from_iterable(split)).difference(self.known))
        # The model adds the first space of each word; one of nothing else would be an empty text.
        self.known |= zip(new, self.model.encode([word[1:] for word in new], num_threads=1), strict=True)
        self.known[" "] = self.space
        found = [list(chain.from_iterable(map(self.known.__getitem__, words))) for words in split]
        for word in new:
            if len(word) > KNOWN_LENGTH:
                del self.known[word]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        return found


def overlap_links(sizes_a: np.ndarray, sizes_b: np.ndarray) -> Rows:
    """How many bytes each token of one sequence shares with each of the other.

    Both cover the same bytes; ``sizes`` are those of their tokens, at least 1.
    """
    def incidence(sizes: np.ndarray) -> Rows:
        starts = np.concatenate([[0], np.cumsum(sizes)])
        return Rows(starts, np.arange(starts[-1]), np.ones(starts[-1], np.int64), int(starts[-1]))

    return incidence(sizes_a).times(incidence(sizes_b).transposed())


def groups_of(links: Rows) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of both sequences, numbered from 0, from their overlap links.

    A link that moves on in both sequences at once follows a byte where both end a token.
    """
    rows = links.row_numbers()
    group = np.cumsum((np.diff(rows, prepend=-1) > 0) & (np.diff(links.columns, prepend=-1) > 0)) - 1
    of_b = np.zeros(links.width, np.int64)
    of_b[links.columns] = group
    return group[links.starts[:-1]], of_b


class Aligned(NamedTuple):
    """Texts with their tokens' groups and the id pairs linked in each.

    ``groups`` writes the ids of each text as ``a1,a2|b1;a3|b2,b3``. The pairs of text ``i``, as
    id of A times ``width`` plus id of B, are ``starts[i]`` to ``starts[i + 1]`` of ``pairs``,
    each linked ``times`` times.
    """

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[str]
    starts: np.ndarray
    pairs: np.ndarray
    times: np.ndarray


class Aligner:
    """Aligns the tokens of two tokenizers, A and B."""

    def __init__(self, a: ByteTokens, b: PieceTokens):
        self.a, self.b = a, b
        self.sizes = [np.array([len(t) for t in side.bytes]) for side in (a, b)]
        self.width = len(b.bytes)
        # Ids as text, with what follows one inside its list and at the list's end.
        self.written = [f"{i}{mark}" for side, marks in ((a, ",|"), (b, ",;")) for mark in marks
                        for i in range(len(side.bytes))]

    def tokens(self, texts: list[str | None]) -> list[list[list[int]]]:
        """The ids of A and B for each text; none where B doesn't restore a space and the text.

        A always does: its vocabulary holds every byte.
        """
        a, b = (side.encode([t or "" for t in texts]) for side in (self.a, self.b))
        for i, text in enumerate(texts):
            if not text or b"".join(map(self.b.bytes.__getitem__, b[i])) != b" " + text.encode():
                a[i] = b[i] = []
        return [a, b]

    def align(self, texts: list[str | None]) -> Aligned:
        (n_a, a), (n_b, b) = ((np.fromiter(map(len, side), np.int64, len(side)),
                               np.fromiter(chain.from_iterable(side), np.int64)) for side in self.tokens(texts))
        group_a, group_b = groups_of(overlap_links(self.sizes[0][a], self.sizes[1][b]))
        n = int(group_a[-1]) + 1 if len(a) else 0
        doc_a = np.repeat(np.arange(len(texts)), n_a)
        first_a = np.flatnonzero(np.diff(group_a, prepend=-1))
        # One row for each id of A in a text: its links with ids of B, summed over the groups.
        row, of = np.unique(doc_a * len(self.a.bytes) + a, return_inverse=True)
        of_a = Rows.gathered(of, group_a, np.ones(len(a), np.int64), len(row), max(n, 1))
        of_b = Rows.gathered(group_b, b, np.ones(len(b), np.int64), max(n, 1), self.width)
        linked = of_a.times(of_b)
        doc, id_a = np.divmod(row, len(self.a.bytes))
        ends = linked.starts[np.searchsorted(doc, np.arange(len(texts) + 1))]
        return Aligned(n_a, n_b, np.bincount(doc_a[first_a], minlength=len(texts)),
                       self._write(n_a + n_b, a, b, group_a, group_b, n), ends,
                       np.repeat(id_a, np.diff(linked.starts)) * self.width + linked.columns, linked.values)

    def _write(self, sizes: np.ndarray, a: np.ndarray, b: np.ndarray, group_a: np.ndarray,
               group_b: np.ndarray, n: int) -> list[str]:
        parts = np.empty(len(a) + len(b), np.int64)
        before_b = np.concatenate([[0], np.cumsum(np.bincount(group_b, minlength=n))])
        up_to_a = np.cumsum(np.bincount(group_a, minlength=n))
        last_a, last_b = (np.diff(g, append=n) > 0 for g in (group_a, group_b))
        parts[np.arange(len(a)) + before_b[group_a]] = a + last_a * len(self.a.bytes)
        parts[np.arange(len(b)) + up_to_a[group_b]] = b + last_b * self.width + 2 * len(self.a.bytes)
        parts, ends = parts.tolist(), np.cumsum(sizes).tolist()
        return ["".join(map(self.written.__getitem__, parts[e - s:e]))[:-1]
                for s, e in zip(sizes.tolist(), ends, strict=True)]


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers from 0 in the smallest type that holds them, whose letter comes first."""
    kind = np.min_scalar_type(int(values.max(initial=0)))
    return kind.char.encode() + values.astype(kind).tobytes()


def _unpacked(content: bytes) -> np.ndarray:
    return np.frombuffer(content, content[:1].decode(), offset=1).astype(np.int64)


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: bytes) -> DataFrame:
    """Each row's numbers of tokens, groups and links, and its ``groups`` of ids.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A text that is NULL or empty,
    or that either tokenizer doesn't restore, has no tokens: zeros and an empty ``groups``. The
    columns from ``block`` on are what ``rate_links`` needs: the documents of a block share one
    list of linked id pairs, which its first row holds with their numbers of documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_vocabulary, piece_model))
    id_type = pa.array([], _arrow_type(docs, "doc_id")).type
    schema = pa.schema([("doc_id", id_type), *((n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")),
                        ("groups", pa.string()), ("block", pa.int64()), ("places", pa.binary()),
                        ("times", pa.binary()), ("block_pairs", pa.list_(pa.int64())),
                        ("block_docs", pa.list_(pa.int64()))])

    def block_of(number: int, ids: list[pa.Array], parts: list[Aligned]) -> pa.RecordBatch:
        pairs, of = np.unique(np.concatenate([p.pairs for p in parts]), return_inverse=True)
        counts, times, at = np.bincount(of, minlength=len(pairs)), [], 0
        places, links = [], []
        for part in parts:
            for start, end in zip(part.starts[:-1].tolist(), part.starts[1:].tolist(), strict=True):
                # The places grow, so their steps are small numbers.
                places.append(_packed(np.diff(of[at + start:at + end], prepend=0)))
                times.append(_packed(part.times[start:end]))
                links.append(int(part.times[start:end].sum()))
            at += len(part.pairs)
        n = len(places)
        return pa.RecordBatch.from_arrays([
            pa.concat_arrays(ids), *(np.concatenate([getattr(p, c) for p in parts])
                                     for c in ("n_a", "n_b", "n_groups")),
            pa.array(links, pa.int64()), pa.array(list(chain.from_iterable(p.groups for p in parts)), pa.string()),
            pa.array(np.full(n, number)), pa.array(places, pa.binary()), pa.array(times, pa.binary()),
            pa.array([pairs] + [None] * (n - 1), pa.list_(pa.int64())),
            pa.array([counts] + [None] * (n - 1), pa.list_(pa.int64()))], schema=schema)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ByteTokens(shared.value[0]), PieceTokens(shared.value[1]))
        number, size = TaskContext.get().partitionId() << 32, 0
        ids, parts = [], []
        for batch in batches:
            texts = batch.column("text").to_pylist()
            ends = np.cumsum([len(t or "") for t in texts])
            at = 0
            while at < len(texts):
                before = ends[at - 1] if at else 0
                to = max(at + 1, int(np.searchsorted(ends, before + CHARS_AT_ONCE, "right")))
                ids.append(batch.column("doc_id").slice(at, to - at))
                parts.append(aligner.align(texts[at:to]))
                size += ends[to - 1] - before
                at = to
                if size >= CHARS_IN_BLOCK:
                    yield block_of(number, ids, parts)
                    number, size, ids, parts = number + 1, 0, [], []
        if parts:
            yield block_of(number, ids, parts)

    id_sql = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        align, f"doc_id {id_sql}, n_a long, n_b long, n_groups long, n_links long, groups string, block long, "
               "places binary, times binary, block_pairs array<long>, block_docs array<long>")


def _arrow_type(docs: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(docs.schema[column].dataType)


def pair_counts(aligned: DataFrame, width: int) -> DataFrame:
    """Per linked pair of ids the number of documents that hold it, and whether no other partner
    of its id of A has more. An id of A has at most ``width`` partners."""
    pairs = aligned.filter("block_pairs is not null").select(
        F.inline(F.arrays_zip(F.col("block_pairs").alias("pair"), F.col("block_docs").alias("n"))))
    return pairs.groupBy("pair").agg(F.sum("n").alias("n_docs")).withColumn(
        "is_best", F.col("n_docs") == F.max("n_docs").over(Window.partitionBy(F.expr(f"pair div {width}"))))


def rate_links(aligned: DataFrame, width: int) -> DataFrame:
    """Adds to the rows of ``align_tokens`` how common their links are in the whole corpus.

    A link counts as many documents as hold its pair of ids linked: ``count_sum`` is the sum over
    all links, and ``n_best`` the number of links that no other partner of their id of A exceeds.
    ``aligned`` is read several times, so it should be a stored table. Each block looks its own
    pairs up, so a pair that all documents hold is joined once for each block, not for each link.
    """
    kept = [c for c in aligned.columns if c not in ("block", "places", "times", "block_pairs", "block_docs")]
    known = pair_counts(aligned, width)
    wanted = aligned.filter("block_pairs is not null").select("block", F.posexplode("block_pairs").alias("at", "pair"))
    found = wanted.join(known, "pair").select(F.col("block").alias("of_block"), "at", "n_docs", "is_best")

    def rate(docs: pa.Table, pairs: pa.Table) -> pa.Table:
        at = pairs.column("at").to_numpy()
        counts, best = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        counts[at] = pairs.column("n_docs").to_numpy()
        best[at] = pairs.column("is_best").to_numpy()
        n_best, count_sum = [], []
        for places, times in zip(docs.column("places").to_pylist(), docs.column("times").to_pylist(), strict=True):
            place, time = np.cumsum(_unpacked(places)), _unpacked(times)
            n_best.append(int(time @ best[place]))
            count_sum.append(int(time @ counts[place]))
        return docs.select(kept).append_column("n_best", pa.array(n_best, pa.int64())) \
            .append_column("count_sum", pa.array(count_sum, pa.int64()))

    fields = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in kept)
    return aligned.drop("block_pairs", "block_docs").groupBy("block").cogroup(
        found.groupBy("of_block")).applyInArrow(
        rate, f"{fields}, n_best long, count_sum long")


def document_token_links(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's token groups between a byte-level and a SentencePiece vocabulary, and how
    common its links are. The files lie in ``tokenizers``, by default the folder TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_FILE), encoding="utf-8") as a, \
            open(os.path.join(folder, PIECE_FILE), "rb") as b:
        vocabulary, model = a.read(), b.read()
    aligned = align_tokens(read_table(spark, tables, "documents"), vocabulary, model)
    digests = aligned.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(
        F.sha2("groups", 256))).drop("groups")
    return rate_links(stage(digests, "aligned-tokens"), len(PieceTokens(model).bytes))

"""SentencePiece encoding with seeded merge-dropout, and lossless decoding."""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.tables import read_table

# The share of merges that are skipped, and the key that decides which.
DROPOUT = 0.1
SEED = 17
MODEL_FILE = "piece_bpe_32k.model"

_SPACE = "▁"
# A word with the spaces before it, the spaces that end a line or text, or a line feed.
_CHUNK = re.compile(r" *[^ \n]+| +|\n")
# Chunks up to this length are segmented together, so many at once; texts are taken together up
# to a number of characters. Both bound the memory of a task.
_SHORT = 32
_CHUNKS_AT_ONCE = 100_000
_CHARS_AT_ONCE = 1_000_000
# Words whose plain segmentation is kept from one call to the next.
_KNOWN_WORDS = 500_000
_MASK = (1 << 64) - 1
_ODD = 0xD6E8FEB86659FD93
_HINT_BITS = 22
_NEVER = np.iinfo(np.int32).max


class _Numbers(dict[str, int]):
    """The numbers of known words; others have -1."""

    def __missing__(self, word: str) -> int:
        return -1


class PieceModel:
    """A BPE vocabulary with byte fallback, read from a SentencePiece model file's bytes.

    The text is encoded as it is, after one added space, so a model that normalises text is
    refused. A literal U+2581, the sign that stands for a space in the vocabulary, and characters
    outside the vocabulary are encoded as bytes, which keeps every text restorable.
    """

    def __init__(self, model: bytes, dropout: float = DROPOUT, seed: int = SEED):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.limit, self.seed = int(dropout * (1 << 32)), seed
        self.bytes: list[bytes] = []
        self.ids: dict[str, int] = {}
        self.rank: dict[str, float] = {}
        self.byte_ids = [0] * 256
        for i in range(processor.get_piece_size()):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes.append(bytes([int(piece[3:5], 16)]))
            elif processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i):
                self.bytes.append(b"")
            else:
                piece = piece.replace(_SPACE, " ")
                self.ids[piece], self.rank[piece] = i, -processor.get_score(i)
                self.bytes.append(piece.encode())
        # The piece of every character that is one, by code point.
        self.characters = np.zeros(0x110000, np.int64)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        if any(re.search("[^ ] |\n", piece) for piece in self.ids):
            raise ValueError("the vocabulary has pieces that reach beyond a word")
        if not all(self.byte_ids) or processor.normalize("  Ａ b ") != f"{_SPACE * 3}Ａ{_SPACE}b{_SPACE}":
            raise ValueError("the model must have byte fallback and leave texts as they are")
        # Every pair of pieces that merges, as one sorted number, with what it merges into.
        order = sorted(self.rank, key=self.rank.__getitem__)
        self.order = np.zeros(len(self.bytes), np.int32)
        self.order[[self.ids[piece] for piece in order]] = np.arange(len(order))
        pairs = sorted((self.ids[piece[:cut]] * len(self.bytes) + self.ids[piece[cut:]], i)
                       for piece, i in self.ids.items() for cut in range(1, len(piece))
                       if piece[:cut] in self.ids and piece[cut:] in self.ids)
        self.pairs, self.merged = (np.array(x, np.int64) for x in zip(*pairs, strict=True))
        # Most pairs merge into nothing, which a look into this table tells without a search.
        self.hints = np.zeros(1 << _HINT_BITS, bool)
        self.hints[self._hint(self.pairs)] = True
        self._forget()

    @staticmethod
    def _hint(pair: np.ndarray) -> np.ndarray:
        return (pair * 0x9E3779B1 >> 20) & ((1 << _HINT_BITS) - 1)

    def skipped(self, merged, at, middle, where):
        """Whether a merge is skipped: a keyed hash of the new piece and its place says so.

        ``where`` tells apart the occurrences of a word. Takes numbers or arrays of unsigned
        64-bit numbers.
        """
        key = self.seed * 0x9E3779B97F4A7C15 & _MASK
        key = np.uint64(key) + where * np.uint64(_ODD) if isinstance(at, np.ndarray) else key + where * _ODD & _MASK
        mixed = (merged << 40 | at << 20 | middle) ^ key
        mixed = mixed * 0xBF58476D1CE4E5B9 & _MASK
        mixed = (mixed ^ mixed >> 29) * 0x94D049BB133111EB & _MASK
        return mixed >> 32 < self.limit

    def segment(self, chunk: str, where: int = 0) -> list[int]:
        """The piece ids of one chunk.

        The agenda holds the possible merges, best first and from the left. One that is skipped
        when it is taken from the agenda leaves its two pieces to merges with others.
        """
        size = len(chunk)
        end, before, agenda = list(range(1, size + 1)), list(range(-1, size)), []

        def offer(at: int, middle: int, stop: int) -> None:
            if (cost := self.rank.get(chunk[at:stop])) is not None:
                heapq.heappush(agenda, (cost, at, middle, stop))

        for at in range(size - 1):
            offer(at, at + 1, at + 2)
        while agenda:
            _, at, middle, stop = heapq.heappop(agenda)
            if end[at] != middle or end[middle] != stop \
                    or self.skipped(self.ids[chunk[at:stop]], at, middle, where):
                continue
            end[at], end[middle] = stop, 0
            if stop < size:
                before[stop] = at
                offer(at, stop, end[stop])
            if at:
                offer(before[at], at, stop)
        found, at = [], 0
        while at < size:
            piece, at = chunk[at:end[at]], end[at]
            found += [self.ids[piece]] if piece in self.ids else \
                [self.byte_ids[b] for b in piece.encode("utf-8", "surrogatepass")]
        return found

    def segment_short(self, chunks: list[str], where: np.ndarray | int | None = None,
                      ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What ``segment`` gives for many short chunks of known characters, all at once.

        Each round takes the first merge of every chunk's agenda; without ``where`` none is
        skipped. Returns the pieces of all chunks one after the other, how many each has, and, if none
        is skipped, the merges as columns of chunk, new piece, and where its two parts start.
        """
        if where is not None:
            where = np.broadcast_to(np.asarray(where, np.uint64), len(chunks))
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        pieces = self.characters[np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32)]
        chunk = np.repeat(np.arange(len(chunks)), lengths)
        place = np.arange(len(pieces)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        cost, into = np.full(len(pieces), _NEVER), np.zeros(len(pieces), np.int64)

        def offer(at: np.ndarray) -> None:
            """Price the merges of the pieces ``at`` with those behind them."""
            at = at[at < len(pieces) - 1]
            at = at[chunk[at] == chunk[at + 1]]
            pair = pieces[at] * len(self.bytes) + pieces[at + 1]
            likely = self.hints[self._hint(pair)]
            at, pair = at[likely], pair[likely]
            found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            known = self.pairs[found] == pair
            at, merged = at[known], self.merged[found[known]]
            if where is not None:
                kept = ~self.skipped(*(x.astype(np.uint64) for x in (merged, place[at], place[at + 1])),
                                     where[chunk[at]])
                at, merged = at[kept], merged[kept]
            cost[at], into[at] = self.order[merged], merged

        offer(np.arange(len(pieces)))
        done, merges = [], [np.empty((4, 0), np.int64)]
        while len(pieces):
            first = np.flatnonzero(np.diff(chunk, prepend=-1))
            sizes = np.diff(first, append=len(chunk))
            best = np.minimum.reduceat(cost, first)
            at = np.flatnonzero((cost == np.repeat(best, sizes)) & (cost != _NEVER))
            at = at[np.diff(chunk[at], prepend=-1) != 0]
            if where is None:
                merges.append(np.stack([chunk[at], into[at], place[at], place[at + 1]]))
            pieces[at], cost[at] = into[at], _NEVER
            left = at[(at > 0)] - 1
            left = left[chunk[left] == chunk[left + 1]]
            cost[left] = _NEVER
            stays = np.ones(len(pieces), bool)
            stays[at + 1] = False
            ended = np.repeat(best == _NEVER, sizes)
            done.append((chunk[ended], pieces[ended]))
            stays &= ~ended
            new = np.cumsum(stays) - 1
            pieces, chunk, place, cost, into = (x[stays] for x in (pieces, chunk, place, cost, into))
            offer(np.concatenate([new[at], new[left]]))
        owner, found = (np.concatenate(x) for x in zip(*done, strict=True))
        return (found[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(chunks)),
                np.concatenate(merges, axis=1))

    def encode(self, texts: list[str], keys: np.ndarray | None = None) -> list[np.ndarray]:
        """The piece ids of each text; an empty one has none.

        Every occurrence of a word draws its own skipped merges, from the text's key and the
        word's place in the text. Most skip none that the plain segmentation takes, and share it.
        """
        split = [_CHUNK.findall(" " + text) if text else [] for text in texts]
        words = np.fromiter(map(len, split), np.int64, len(split))
        chunks = list(chain.from_iterable(split))
        if not chunks:
            return [np.empty(0, np.int32) for _ in texts]
        if len(self.known) > _KNOWN_WORDS:
            self._forget()
        place = np.arange(len(chunks)) - np.repeat(np.cumsum(words) - words, words)
        where = place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        if keys is not None:
            where += np.repeat(keys.astype(np.uint64), words)
        used = np.fromiter(map(self.known.__getitem__, chunks), np.int64, len(chunks))
        new = np.flatnonzero(used < 0)
        self._learn({chunks[i] for i in new.tolist()})
        used[new] = [self.known[chunks[i]] for i in new.tolist()]
        segmented = []
        if self.known:
            segmented.append(self.plain[:2])
            changed = self._changed(used, where)
            used[changed] = len(self.known) + np.arange(len(changed))
            for at in range(0, len(changed), _CHUNKS_AT_ONCE):
                part = changed[at:at + _CHUNKS_AT_ONCE]
                segmented.append(self.segment_short([chunks[i] for i in part], where[part])[:2])
        others = np.flatnonzero(used < 0)
        used[others] = sum(len(counts) for _, counts in segmented) + np.arange(len(others))
        segmented += [(np.array(ids), np.array([len(ids)]))
                      for ids in (self.segment(chunks[i], int(where[i])) for i in others)]
        pieces, counts = (np.concatenate(x) for x in zip(*segmented, strict=True))
        sizes = counts[used]
        ends = np.cumsum(sizes)
        first = (np.cumsum(counts) - counts)[used]
        whole = pieces[np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1])].astype(np.int32)
        return np.split(whole, np.concatenate([[0], ends])[np.cumsum(words)][:-1])

    def _learn(self, new: set[str]) -> None:
        """Keep the plain segmentation of short words, and its merges in the order of the words."""
        odd = set("".join(new)).difference(self.ids)
        short = [c for c in new if len(c) <= _SHORT and odd.isdisjoint(c)]
        if not short:
            return
        pieces, counts, merges = self.segment_short(short)
        of, *merges = merges[:, np.argsort(merges[0], kind="stable")]
        begin, end = self.n_merges, self.n_merges + len(of)
        if end > self.merges.shape[1]:
            # Room for as many again, so that what is kept is seldom copied.
            self.merges = np.concatenate([self.merges[:, :begin], np.empty((3, 2 * end - begin), np.int32)], axis=1)
        self.merges[:, begin:end], self.n_merges = merges, end
        self.known.update(zip(short, range(len(self.known), len(self.known) + len(short)), strict=True))
        self.plain = [np.concatenate(x) for x in zip(
            self.plain, (pieces, counts, np.bincount(of, minlength=len(short))), strict=True)]

    def _forget(self) -> None:
        self.known = _Numbers()
        # The pieces of all known words, how many each has, and how many merges led to them.
        self.plain = [np.empty(0, np.int64) for _ in range(3)]
        self.merges, self.n_merges = np.empty((3, 0), np.int32), 0

    def _changed(self, used: np.ndarray, where: np.ndarray) -> np.ndarray:
        """The occurrences that skip one of the merges of their word's plain segmentation.

        ``used`` holds the number of each occurrence's word, or -1.
        """
        counts = self.plain[2]
        known = np.flatnonzero(used >= 0)
        sizes = counts[used[known]]
        of = np.repeat(known, sizes)
        at = np.arange(len(of)) + np.repeat((np.cumsum(counts) - counts)[used[known]]
                                            - np.cumsum(sizes) + sizes, sizes)
        return np.unique(of[self.skipped(*self.merges[:, at].astype(np.uint64), where[of])])

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``encode`` was given."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "surrogatepass")[1:]


def encode_documents(docs: DataFrame, model: bytes, dropout: float = DROPOUT, seed: int = SEED,
                     ) -> DataFrame:
    """Each row's ``pieces``, their number, and whether they decode to the very text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Which merges are skipped
    depends on the seed, the document's id and the word's place in the text, so a rerun gives the
    same pieces, and each occurrence of a word has its own. A NULL text has NULL pieces, an empty
    one has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = PieceModel(shared.value, dropout, seed)
        for batch in batches:
            chars = batch["text"].str.len().fillna(0).cumsum()
            for _, part in batch.groupby(chars // _CHARS_AT_ONCE):
                texts = part["text"].tolist()
                found = model.encode([text or "" for text in texts], part["key"].to_numpy())
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].array,
                    "pieces": [None if t is None else ids for t, ids in zip(texts, found, strict=True)],
                    "n_pieces": pd.array([None if t is None else len(ids) for t, ids in
                                          zip(texts, found, strict=True)], "Int32"),
                    "restored": pd.array([None if t is None else model.decode(ids) == t for t, ids in
                                          zip(texts, found, strict=True)], "boolean")})

    rows = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("key"))
    return rows.mapInPandas(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                    "pieces array<int>, n_pieces int, restored boolean")


def read_model(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's pieces under merge-dropout."""
    return encode_documents(read_table(spark, tables, "documents"), read_model())

"""Secrets in texts: assigned values, access keys, hex strings and incompressible tokens."""

from __future__ import annotations

import functools
import re
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.tables import read_table

# The kinds in the order that ties at one start take.
KINDS = ("assign", "access", "hex", "novel")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE)
_ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# Words that make a context sensitive, and how far after one a candidate may start; secrets in
# between don't count, so a list of keys is found to its end.
_SENSITIVE = ("passw", "secret", "token", "apikey", "api_key", "api key", "credential",
              "private key", "private_key", "authorization", "bearer", "signature", "access key")
_REACH = 60
# An equals sign ends a name; only at the end of a value it is padding.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
_SURROUNDING = 400

# What names and code near a secret are made of; a candidate that repeats it is not novel.
IDENTIFIERS = (
    "access account address api app application auth authorization base64 bearer bucket bytes "
    "cache certificate class client config connection const context cookie credential database "
    "default delete description digest document domain email enabled encoding endpoint environment "
    "error example export false file format function handler hash header host http https id import "
    "index info instance integer json key length level localhost login manager message method model "
    "module name number object option output package page parameter password path placeholder port "
    "private process profile project property protocol provider public query region request require "
    "resource response result return schema secret security self server service session setting "
    "signature source state static status storage string system table target template test text "
    "timeout timestamp token true type undefined update url user username value variable version "
    "0123456789 1234567890 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ your_api_key_here "
    "xxxxxxxxxxxxxxxx 0000000000000000")
# Compressed bytes per character that a candidate must add. Random letters and digits add 0.66
# and more, nearly all names made of known words less.
MIN_NOVELTY = 0.66


class Span(NamedTuple):
    start: int
    kind: int
    end: int


@functools.cache
def _compressor() -> zstandard.ZstdCompressor:
    primer = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(),
                                           dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=19, dict_data=primer, write_content_size=False,
                                    write_checksum=False, write_dict_id=False)


def novelty(candidate: str, surrounding: str) -> float:
    """The compressed bytes that a candidate adds to its surroundings, per character.

    The compressor is primed with the identifier dictionary, so only what neither that nor the
    surroundings hold costs bytes. A few dictionary words precede short surroundings, which
    alone would be stored uncompressed.
    """
    before = f"{IDENTIFIERS[:200]} {surrounding}".encode()
    compress = _compressor().compress
    return (len(compress(before + candidate.encode())) - len(compress(before))) / len(candidate)


def find_secrets(text: str | None) -> list[Span]:
    """All spans of a text in order, in code points with exclusive ends; none for NULL."""
    if not text:
        return []
    lower, spans = text.lower(), []
    if any(word in lower for word in _ASSIGN_WORDS):
        spans += [Span(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text)
                  if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [Span(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [Span(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if any(word in lower for word in _SENSITIVE):
        spans += _novel_spans(text, spans)
    return sorted(spans)


def _novel_spans(text: str, known: list[Span]) -> list[Span]:
    """Incompressible tokens near a sensitive word that no other rule has found."""
    found, known = [], sorted(known)
    at, before, context = 0, 0, ""
    for m in _CANDIDATE.finditer(text):
        while at < len(known) and known[at].end <= m.start():
            at += 1
        secret = at < len(known) and known[at].start < m.end()
        context = (context + text[max(before, m.start() - _REACH):m.start()].lower())[-_REACH:]
        before = m.end()
        if not secret and re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0]) \
                and any(word in context for word in _SENSITIVE):
            around = (text[max(0, m.start() - _SURROUNDING):m.start()]
                      + text[m.end():m.end() + _SURROUNDING])
            if secret := novelty(m[0], around) >= MIN_NOVELTY:
                found.append(Span(m.start(), 3, m.end()))
        name = m[0][-_REACH:].lower()
        if not secret or any(word in name for word in _SENSITIVE):
            context = (context + name)[-_REACH:]
    return found


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def scan_documents(docs: DataFrame) -> DataFrame:
    """The secrets of every row's whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns per row the number
    of spans of each kind and all ``spans`` as ``kind:start:end``, joined by commas in order.
    ``base_spans`` leaves out the novel ones. Empty and NULL texts have none.
    """
    @F.pandas_udf("n_assign long, n_access long, n_hex long, n_novel long, "
                  "base_spans string, spans string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = find_secrets(text)
            rows.append([*(sum(s.kind == k for s in spans) for k in range(len(KINDS))),
                         _written([s for s in spans if s.kind < 3]), _written(spans)])
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_novel",
                                           "base_spans", "spans"])

    return docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's secrets, with a digest of those that fixed patterns find."""
    found = scan_documents(read_table(spark, tables, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_novel")

"""Token alignment against a brute-force version, on small made-up texts."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from blotter.llm import alignment

TEXTS = ["The cat sat on the mat.", None, "", "The cat sat on the mat.", "ß é 日本語 text", "b" * 700,
         "odd  spaces \t and\nlines ", "▁ is a sign", "<|endoftext|> <s> </s>", "\x00\x01", " ", "== = ===" * 40,
         "internationalisation of tokenisation", "the the the"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, alignment.BYTE_FILE), encoding="utf-8") as a, \
            open(os.path.join(folder, alignment.PIECE_FILE), "rb") as b:
        return a.read(), b.read()


def brute(texts, a, b):
    """Groups by comparing the ends of all tokens, links by pairing all tokens of a group."""
    split = []
    for text in texts:
        groups = []
        raw = (" " + (text or "")).encode()
        ids = [side.encode([text])[0] if text else [] for side in (a, b)]
        if text and all(b"".join(side.bytes[i] for i in x) == raw for side, x in zip((a, b), ids, strict=True)):
            ends = [list(np.cumsum([len(side.bytes[i]) for i in x])) for side, x in zip((a, b), ids, strict=True)]
            start = 0
            for cut in sorted(set(ends[0]) & set(ends[1])):
                groups.append([[i for i, e in zip(x, at, strict=True) if start < e <= cut]
                               for x, at in zip(ids, ends, strict=True)])
                start = cut
        split.append(groups)
    links = [[(i, j) for x, y in groups for i in x for j in y] for groups in split]
    docs = Counter(pair for found in links for pair in set(found))
    most = defaultdict(int)
    for (i, _), n in docs.items():
        most[i] = max(most[i], n)
    return [(sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(found),
             sum(docs[p] == most[p[0]] for p in found), sum(docs[p] for p in found),
             ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups))
            for groups, found in zip(split, links, strict=True)]


@pytest.mark.parametrize("block", [10, 16_000_000])
def test_links_equal_brute_force(spark, files, monkeypatch, block):
    monkeypatch.setattr(alignment, "CHARS_IN_BLOCK", block)
    random.seed(1)
    texts = TEXTS + ["".join(random.choices("abcdeé  \n=-日", k=random.randint(1, 90))) for _ in range(60)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, texts[0], "x", 1), (3, texts[3], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string, n_a int").repartition(3)
    a, b = alignment.ByteTokens(files[0]), alignment.PieceTokens(files[1])
    aligned = alignment.align_tokens(docs, *files).cache()
    found = alignment.rate_links(aligned, len(b.bytes)).collect()
    want = brute([r[1] for r in rows], a, b)
    assert Counter((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in found) \
        == Counter((r[0], *w) for r, w in zip(rows, want, strict=True))
    assert any(w[0] == 0 for r, w in zip(rows, want, strict=True) if r[1])


def test_ids_equal_the_tokenizer_library(files):
    import tokenizers
    library = tokenizers.Tokenizer.from_str(files[0])
    library.encode_special_tokens = True
    texts = [t for t in TEXTS if t]
    assert alignment.ByteTokens(files[0]).encode(texts) == \
        [x.ids for x in library.encode_batch([" " + t for t in texts], add_special_tokens=False)]
    import sentencepiece
    whole = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    texts += ["  two  spaces  ", "   ", "a▁b ▁ c", "x" * 90 + " end "]
    pieces = alignment.PieceTokens(files[1])
    assert pieces.encode(texts) == pieces.encode(texts) == whole.encode(texts)


def test_sparse_products_equal_dense_ones(monkeypatch):
    monkeypatch.setattr(alignment, "PRODUCTS_AT_ONCE", 7)
    random.seed(2)
    rng = np.random.default_rng(2)
    for _ in range(50):
        a, b = rng.integers(0, 3, (6, 5)) * (rng.random((6, 5)) < 0.4), rng.integers(0, 3, (5, 7))
        left, right = (alignment.Rows.gathered(*np.nonzero(x), x[np.nonzero(x)], *x.shape) for x in (a, b))
        found = left.times(right)
        dense = np.zeros((6, 7), int)
        dense[found.row_numbers(), found.columns] = found.values
        assert (dense == a @ b).all()


def test_empty_table(spark, files):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.rate_links(alignment.align_tokens(none, *files).cache(), 32_000).count() == 0

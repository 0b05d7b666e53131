"""Merge-dropout of repeated words."""

import numpy as np

from blotter.llm import pieces


def test_each_occurrence_is_segmented_on_its_own():
    model = pieces.PieceModel(pieces.read_model(), 0.1)
    text = " ".join(["international"] * 400)
    keys = np.arange(30)
    found = model.encode([text] * 30, keys)
    assert len({tuple(ids) for ids in found}) == 30
    assert all(model.decode(ids) == text for ids in found)
    assert [x.tolist() for x in model.encode([text] * 30, keys)] == [x.tolist() for x in found]
    # Alone or with others, a text has the same pieces, and they are those of one word at a time.
    assert model.encode([text], keys[7:8])[0].tolist() == found[7].tolist()
    step = 0x9E3779B97F4A7C15
    assert found[7].tolist() == sum((model.segment(" international", 7 + i * step & (1 << 64) - 1)
                                     for i in range(400)), [])
    within = {tuple(model.segment(" international", i * step & (1 << 64) - 1)) for i in range(400)}
    assert len(within) > 4


def test_kept_words_change_no_pieces(monkeypatch):
    texts = ["the same words again and again", "again the same  words, ß 日本", "the end"] * 3
    keys = np.arange(len(texts))
    model = pieces.read_model()
    at_once = pieces.PieceModel(model, 0.3).encode(texts, keys)
    for most in (0, 5, 10**6):
        monkeypatch.setattr(pieces, "_KNOWN_WORDS", most)
        one = pieces.PieceModel(model, 0.3)
        found = [one.encode([t], keys[i:i + 1])[0].tolist() for i, t in enumerate(texts)]
        assert found == [x.tolist() for x in at_once]


def test_new_words_do_not_copy_the_kept_ones():
    model = pieces.PieceModel(pieces.read_model(), 0.1)
    model.encode(["many different words come first"])
    kept = model.merges
    model.encode(["then another"])
    assert model.merges is kept

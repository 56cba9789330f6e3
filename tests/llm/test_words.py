"""Word hashing agrees with splitting by pattern, for texts of every shape."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidyspark.llm import words as W

PATTERNS = {"PLAIN": (r"[^\x20\x09-\x0D]+", False), "LOWER": (r"[^\x20\x09-\x0D]+", True),
            "ALPHANUMERIC": (r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", True)}


def lower_ascii(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


@pytest.mark.parametrize("name", PATTERNS)
@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.one_of(st.none(), st.text(alphabet="aAbB1 \n\t-é 😀", max_size=30)), max_size=8))
def test_same_words_and_runs(name, texts):
    pattern, lower = PATTERNS[name]
    split = [re.findall(pattern, lower_ascii(t or "") if lower else t or "") for t in texts]
    got = W.words_of(pa.array(texts, pa.string()), getattr(W, name))
    assert got.counts.tolist() == [len(s) for s in split]
    flat = [w for s in split for w in s]
    numbers = {}
    for word, h in zip(flat, got.hashes.tolist()):
        assert numbers.setdefault(word, h) == h
    assert len(set(numbers.values())) == len(numbers)
    for k in (1, 2, 3):
        hashes, fits = got.runs(k)
        expected = [tuple(s[i : i + k]) if i + k <= len(s) else None for s in split for i in range(len(s))]
        assert fits.tolist() == [e is not None for e in expected]
        numbers = {}
        for run, h in zip(expected, hashes.tolist()):
            assert numbers.setdefault(run, h) == h
        assert len(set(numbers.values())) == len(numbers)


def test_pieces_do_not_change_hashes(monkeypatch):
    texts = pa.array(["ab cd " * 40, None, "x" * 300, "ab"])
    whole = W.words_of(texts, W.PLAIN)
    runs = whole.runs(3)[0].tolist()
    monkeypatch.setattr(W, "_PIECE", 64)
    cut = W.words_of(texts, W.PLAIN)
    assert cut.hashes.tolist() == whole.hashes.tolist() and cut.runs(3)[0].tolist() == runs


def test_slices_cover_all_rows():
    batch = pa.record_batch({"text": ["a" * 10, None, "b" * 50, "", "c"]})
    parts = list(W.slices(batch, most=12))
    assert pa.Table.from_batches(parts).column("text").to_pylist() == batch.column("text").to_pylist()
    assert [p.num_rows for p in parts] == [2, 1, 2]

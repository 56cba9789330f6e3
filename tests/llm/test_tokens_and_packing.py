"""Token counts equal the tokenizer's on whole texts; packing keeps every id once."""

import os
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidyspark.llm import curve_packing, tokens

WORD, BYTE = "word_bpe_49k.json", "byte_bpe_50k.json"
ODD = [None, "", " ", "Hello  world\n\n it's\t fine", "a<|endoftext|> b <|endoftext|>", "x\x1c y  z　　w", "Über 東京 ﬁ é ́a",
       "long " * 3000, "w" * 5000, "same text", "same text"]


@cache
def tokenizer(file):
    return Tokenizer.from_file(tokens.tokenizer_path(file))


@pytest.mark.parametrize("file", [WORD, BYTE])
@settings(max_examples=200, deadline=None)
@given(text=st.text(alphabet="aB's1 \n\t\r\x1c\x85 　é́東.<|>!", max_size=40))
def test_pieces_encode_like_the_whole(file, text):
    whole = tokenizer(file).encode(text, add_special_tokens=False).ids
    (found,) = tokens.id_encoder(file)([text])
    assert np.frombuffer(b"".join(found), "<u4").tolist() == whole


def test_byte_level_ids_take_any_run_of_white_space():
    assert isinstance(tokens.id_encoder(BYTE), tokens.ByteEncoder) and isinstance(tokens.id_encoder(WORD), tokens.PieceEncoder)
    for text in ["a" + " " * 600_000 + "b<|endoftext|> c", "\n " * 400_000]:
        (found,) = tokens.id_encoder(BYTE)([text])
        assert np.frombuffer(b"".join(found), "<u4").tolist() == tokenizer(BYTE).encode(text, add_special_tokens=False).ids


def test_long_texts_are_cut_safely(monkeypatch):
    monkeypatch.setattr(tokens, "PART_CHARS", 7)
    text = "one  two three\nfour, five " * 9
    assert len(list(tokens.parts(text))) > 10 and "".join(tokens.parts(text)) == text
    whole = tokenizer(BYTE).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(b"".join(p for t in tokens.id_encoder(BYTE)(list(tokens.parts(text))) for p in t), "<u4").tolist() == whole


def test_token_count_column(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.n for r in docs.select("doc_id", tokens.token_count("text", WORD).alias("n")).collect()}
    whole = tokenizer(WORD)
    assert got == {i: len(whole.encode(t or "", add_special_tokens=False)) for i, t in enumerate(ODD)}
    assert docs.where("false").select(tokens.token_count("text", WORD)).collect() == []


def test_hilbert_curve_visits_neighbours():
    side = 8
    cells = np.array([(a, b, c) for a in range(side) for b in range(side) for c in range(side)])
    order = np.argsort(curve_packing.hilbert_index(cells, 3))
    assert sorted(curve_packing.hilbert_index(cells, 3)) == list(range(side**3))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def test_packing_round_trip(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, length string").repartition(4)
    rows = curve_packing.pack(docs, BYTE, end_id=1, length=256).collect()
    for i, text in enumerate(ODD):
        ids = [*tokenizer(BYTE).encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [x for r in pieces for x in np.frombuffer(r.ids, "<u4").tolist()] == ids
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    for s in {r.sequence_id for r in rows}:
        pieces = sorted((r for r in rows if r.sequence_id == s), key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in pieces]).tolist()
        assert [r.offset for r in pieces] == [0, *ends[:-1]] and ends[-1] <= 256 and ends[-1].bit_count() == 1
    assert curve_packing.pack(docs.where(F.lit(False)), BYTE, end_id=1).collect() == []


def test_similar_documents_are_neighbours(spark):
    topics = ["red green blue yellow", "iron copper tin lead", "oak elm pine birch"]
    docs = spark.createDataFrame([(i, " ".join([topics[i % 3]] * 20)) for i in range(30)], "doc_id long, text string")
    place = {r.doc_id: r.p for r in docs.select("doc_id", curve_packing.content_position("text").alias("p")).collect()}
    assert all(place[i] == place[i % 3] for i in place) and len(set(place.values())) == 3
    assert os.environ["TOKENIZER_DIR"]

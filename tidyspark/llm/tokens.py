"""Token counts, and the exact token ids, of whole texts.

A byte-pair tokenizer first splits a text into words and never merges across
them, so a text may be cut wherever a word is followed by white space without
changing its ids. Texts are cut there, repeated pieces are encoded once per
worker, and the rest goes to the tokenizer in batches. Where ids are wanted and
the tokenizer works on bytes, tiktoken gives the same ids in half the time.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode's white space, which is what tokenizers mean by \s.
_WHITE = r"\t-\r \x85\xa0  -     　"
_pieces = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+").findall
_boundary = re.compile(f"(?<=[^{_WHITE}])(?=[{_WHITE}])").search
PART_CHARS = 1 << 20
KNOWN_PIECES = 400_000


def tokenizer_path(file: str) -> str:
    """A relative name is looked up in the folder ``TOKENIZER_DIR`` names on
    the machine that runs the task."""
    return file if os.path.isabs(file) else os.path.join(os.environ["TOKENIZER_DIR"], file)


def parts(text: str) -> Iterator[str]:
    """Cut a long text at safe boundaries into parts of about a million characters."""
    at = 0
    while len(text) - at > PART_CHARS and (cut := _boundary(text, at + PART_CHARS)):
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:] if at else text


class PieceEncoder:
    """Encodes texts piece by piece; ``keep`` says what to remember of a
    piece's encoding (its length or its ids). The memory of pieces starts
    afresh when it is full, which costs time but changes no result."""

    def __init__(self, file: str, keep: Callable[[Any], Any]):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer, self.keep, self.known = Tokenizer.from_file(tokenizer_path(file)), keep, {}
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def __call__(self, texts: list[str]) -> list[list[Any]]:
        """For each text, what was kept of each of its pieces, in order."""
        split = [_pieces(t) for t in texts]
        wanted = set().union(*split)
        new = list(wanted - self.known.keys())
        if len(self.known) + len(new) > KNOWN_PIECES:
            self.known.clear()
            new = list(wanted)
        for a in range(0, len(new), 8192):
            some = new[a : a + 8192]
            found = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.known.update(zip(some, map(self.keep, found)))
        return [list(map(self.known.__getitem__, s)) for s in split]


@cache
def length_encoder(file: str) -> PieceEncoder:
    return PieceEncoder(file, len)


# How byte-level tokenizers split a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_ranks(tokenizer: dict) -> dict[bytes, int] | None:
    """The vocabulary by bytes, if a tokenizer's JSON describes plain byte-level
    pairs merged in the order of their ids; otherwise None."""
    model, split = tokenizer["model"], tokenizer["pre_tokenizer"] or {}
    options = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
    if (tokenizer["normalizer"] or model["type"] != "BPE" or any(model.get(o) for o in options)
            or (split["type"], split.get("add_prefix_space"), split.get("use_regex")) != ("ByteLevel", False, True)
            or any(t[o] for t in tokenizer["added_tokens"] for o in ("single_word", "lstrip", "rstrip", "normalized"))):
        return None
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]  # these bytes stand for themselves, the others for U+0100 on
    byte_of = {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(visible)))}
    added = {t["content"] for t in tokenizer["added_tokens"]}
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(set(merged)):
        return None
    return {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if token not in added}


class ByteEncoder:
    """Ids of whole texts by a byte-level tokenizer, in the form of ``PieceEncoder``."""

    def __init__(self, tokenizer: dict, ranks: dict[bytes, int], otherwise: Callable[[], PieceEncoder]):
        import tiktoken

        special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.encoding = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        self.otherwise = otherwise

    def __call__(self, texts: list[str]) -> list[list[bytes]]:
        return [self._ids(t) for t in texts]

    def _ids(self, text: str) -> list[bytes]:
        try:
            return [self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()]
        except ValueError:  # hundreds of thousands of white space characters in a row
            return self.otherwise()([text])[0]


@cache
def _piece_ids(file: str) -> PieceEncoder:
    return PieceEncoder(file, lambda e: np.array(e.ids, "<u4").tobytes())


@cache
def id_encoder(file: str) -> PieceEncoder | ByteEncoder:
    """Keeps ids as little-endian unsigned 32-bit numbers."""
    with open(tokenizer_path(file), encoding="utf-8") as f:
        tokenizer = json.load(f)
    ranks = byte_ranks(tokenizer)
    return _piece_ids(file) if ranks is None else ByteEncoder(tokenizer, ranks, lambda: _piece_ids(file))


def token_count(text: str | Column, tokenizer: str) -> Column:
    """How many tokens ``tokenizer`` (a ``tokenizers`` JSON file) makes of a
    text, without added special tokens; 0 for a null or empty text. Strings of
    special tokens inside a text count as the tokenizer's default has it."""

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = length_encoder(tokenizer)
        for batch in batches:
            yield pa.array(_balanced_counts(encode, batch), pa.int64())

    return F.arrow_udf(count, "bigint")(text)


def _balanced_counts(encode: PieceEncoder, texts: pa.Array) -> np.ndarray:
    """Token counts, encoding parts in batches of about equal size."""
    counts, owners, waiting, size = np.zeros(len(texts), np.int64), [], [], 0

    def finish() -> None:
        for i, lengths in zip(owners, encode(waiting)):
            counts[i] += sum(lengths)

    for i, text in enumerate(texts):
        for part in parts(text.as_py() or ""):
            owners.append(i)
            waiting.append(part)
            size += len(part)
            if size >= PART_CHARS:
                finish()
                owners, waiting, size = [], [], 0
    if waiting:
        finish()
    return counts

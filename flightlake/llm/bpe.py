"""Exact byte pair encoding of whole texts, and decoding, for a word-end vocabulary file.

A word's tokens are found without replaying its merges.  An Aho-Corasick
automaton lists the tokens that start at each position; the encoder takes the
longest one that can stand after the token before it, and steps back where
none can.  Two tokens can stand side by side if encoding their joined text
gives the same two tokens; a sequence whose neighbours all pass that test is
the one the merges produce, so every position is settled at most once.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import count
from math import inf
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm import text as T

WORD_END = "</w>"
#: Words kept with their tokens in each Python worker, and the longest that is kept.
KEPT_WORDS, KEPT_CHARS = 1_000_000, 40

_SPACE = r"\t-\r \x85\xa0  -     　"


def default_vocabulary() -> str:
    """The word-end vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache(2)
def word_pattern(last: int = sys.maxunicode) -> re.Pattern:
    """Contractions, runs of letters, single digits, and runs of other signs, for characters up to ``last``.

    The first 65,536 characters fit a bit table that ``re`` looks up; further ranges are searched one by one.
    """
    every = "".join(map(chr, range(last + 1)))
    letters, digits = ("".join(f"\\U{ord(x[0]):08x}-\\U{ord(x[-1]):08x}" for x in regex.findall(kind, every))
                       for kind in (r"\p{L}+", r"\p{N}+"))
    # Letters come first because most words are letters and no other alternative starts with one.
    return re.compile(f"[{letters}]+|'s|'t|'re|'ve|'m|'ll|'d|[{digits}]|[^{_SPACE}{letters}{digits}]+")


_BEYOND_TABLE = re.compile("[\U00010000-\U0010ffff]")


def words_of(text: str) -> list[str]:
    """The words of a normalized text."""
    beyond = not text.isascii() and _BEYOND_TABLE.search(text)
    return word_pattern(sys.maxunicode if beyond else 0xFFFF).findall(text)


def byte_names() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself if it is printable."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = count(256)
    return {chr(b if b in printable else next(spare)): b for b in range(256)}


def normalized(text: str) -> str:
    """Composed characters in lower case, each character by itself."""
    if not text.isascii() and not unicodedata.is_normalized("NFC", text):
        text = unicodedata.normalize("NFC", text)
    return text.replace("Σ", "σ").lower()


class _Spines(dict):
    """For a token, the parts at one of its edges from a single byte up, each with the rank that ends it."""

    def __init__(self, halves: dict[int, tuple[int, int]], side: int):
        super().__init__()
        self.halves, self.side = halves, side

    def __missing__(self, token: int) -> tuple:
        parts, part = [(token, inf)], token
        while part in self.halves:
            rank, part = part, self.halves[part][self.side]
            parts.append((part, rank))
        self[token] = found = tuple(reversed(parts))
        return found


class Kept(dict):
    """Results of a function by its short arguments; those not used for long are forgotten."""

    def __init__(self, function: Callable[[str], bytes], most: int = KEPT_WORDS):
        super().__init__()
        self.function, self.half, self.earlier = function, most // 2, {}

    def __missing__(self, key: str) -> bytes:
        found = self.earlier.get(key)
        if found is None:
            found = self.function(key)
        if len(key) <= KEPT_CHARS:
            if len(self) >= self.half:
                # What is still in use comes back from the earlier half; the rest goes with it.
                self.earlier = dict(self)
                self.clear()
            self[key] = found
        return found


class Encoder:
    """Maps texts to their token ids, packed as little-endian 32-bit integers."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids = spec["model"]["vocab"]
        # A word is written in 512 signs: its bytes, the last one raised by 256.
        signs = {name: chr(b) for name, b in byte_names().items()}
        signs |= {name + WORD_END: chr(256 + b) for name, b in byte_names().items()}
        self.merged: dict[tuple[int, int], int] = {}
        for left, right in spec["model"]["merges"]:
            signs[left + right] = signs[left] + signs[right]
            self.merged[ids[left], ids[right]] = ids[left + right]
        halves = {whole: pair for pair, whole in self.merged.items()}
        self.right_edge, self.left_edge = _Spines(halves, 1), _Spines(halves, 0)
        self.tokens = ahocorasick.Automaton()
        #: For each token, the longest token that it starts with, and its length.
        self.shorter: dict[int, tuple[int, int] | None] = {}
        known = {written: (ids[name], len(written)) for name, written in signs.items()}
        for written, found in known.items():
            self.tokens.add_word(written, found)
            self.shorter[found[0]] = next(
                (known[written[:n]] for n in range(len(written) - 1, 0, -1) if written[:n] in known), None)
        self.tokens.make_automaton()
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.pairs: dict[tuple[int, int], bool] = {}
        self.words = Kept(self.word_ids)

    def side_by_side(self, left: int, right: int) -> bool:
        """Whether no merge joins the two tokens' edges before both are complete (ids rise with merge rank)."""
        known = self.pairs.get((left, right))
        if known is None:
            ends, starts, i, j = self.right_edge[left], self.left_edge[right], 0, 0
            while True:
                (end, end_until), (start, start_until) = ends[i], starts[j]
                rank = self.merged.get((end, start), inf)
                if rank < end_until and rank <= start_until and rank < inf:
                    known = False
                    break
                if end_until == start_until == inf:
                    known = True
                    break
                if end_until <= start_until:
                    i += 1
                else:
                    j += 1
            if len(self.pairs) >= KEPT_WORDS:
                self.pairs.clear()
            self.pairs[left, right] = known
        return known

    def word_tokens(self, word: str) -> list[int]:
        data = word.encode("utf-8", "replace").decode("latin-1")
        written = data[:-1] + chr(256 + ord(data[-1]))
        matches, known, shorter = self.tokens.iter_long, self.pairs.get, self.shorter
        path: list[tuple[int, int]] = []
        closed: set[int] = set()  # positions from which no sequence reaches the end
        at, end, before = 0, len(written), 0
        tried = next(matches(written))[1]
        while True:
            while tried:  # longest first
                token, size = tried
                if at + size not in closed:
                    fits = not path or known((before, token))
                    if fits or fits is None and self.side_by_side(before, token):
                        break
                tried = shorter[token]
            if tried:
                path.append(tried)
                at, before = at + size, token
                if at == end:
                    return [token for token, _ in path]
                tried = next(matches(written, at))[1]
            else:
                closed.add(at)
                token, size = path.pop()
                at, before = at - size, path[-1][0] if path else 0
                tried = shorter[token]

    def word_ids(self, word: str) -> bytes:
        tokens = self.word_tokens(word)
        return pack(f"<{len(tokens)}I", *tokens)

    def encode(self, text: str | None) -> bytes:
        """The packed ids of a whole text; special tokens written out in it get their own ids."""
        if not text:
            return b""
        parts = self.special_pattern.split(text) if "<|" in text else [text]
        return b"".join(
            pack("<I", self.special[part]) if part in self.special
            else b"".join(map(self.words.__getitem__, words_of(normalized(part)))) for part in parts)


@lru_cache(2)
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, built once in each Python worker."""
    return Encoder(path)


@lru_cache(2)
def offset_table(path: str) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' texts end to end, a blank after each, and where each id's text starts."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    names = {i: name for name, i in spec["model"]["vocab"].items()} | {
        x["id"]: x["content"] for x in spec["added_tokens"]}
    texts = [f"{names.get(i, '')} ".encode() for i in range(max(names) + 1)]
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def decode(ids: np.ndarray, path: str) -> bytes:
    """The UTF-8 text of the tokens, a blank between each two, copied out of the offset table."""
    if not len(ids):
        return b""
    texts, starts = offset_table(path)
    sizes = starts[ids + 1] - starts[ids]
    ends = np.cumsum(sizes)
    return texts[np.arange(ends[-1]) + np.repeat(starts[ids] - ends + sizes, sizes)][:-1].tobytes()


def encode_texts(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each whole text as little-endian unsigned 32-bit integers.

    A null or empty text has no ids.  Rows keep their order within partitions;
    repeated rows are encoded each; other columns are not read.
    """
    path = path or default_vocabulary()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        for part in T.text_slices(batches):
            ids = [encode(text) for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and the decoded ``text``; no ids, or null, give an empty text."""
    path = path or default_vocabulary()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in T.text_slices(batches, "ids", T.SLICE_BYTES // 2):
            texts = [decode(np.frombuffer(ids or b"", "<u4").astype(np.int64), path).decode()
                     for ids in part.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")

"""Secrets in whole texts: keyword hits first, then anchored patterns, then checksums.

One Aho-Corasick pass finds the few places where a secret can start.  Regular
expressions run only there, anchored to the hit.  Tokens that carry their own
checksum or signed header count only if it is right.
"""

from __future__ import annotations

import base64
import json
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm import text as T

#: The order of kinds that start at the same place.
KINDS = ("assign", "access", "hex", "platform", "signed", "block")
MASK = "[secret]"

_HEX_DIGITS = ~np.isin(np.arange(256), list(b"0123456789abcdef"))
_LONG_HEX = re.compile("[0-9a-f]{32,}")
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def has_checksum(token: str) -> bool:
    """Whether the last six characters are the CRC-32 of those after the prefix, in base 62."""
    body, check = token[4:-6], 0
    for sign in token[-6:]:
        check = check * 62 + _BASE62.index(sign)
    return zlib.crc32(body.encode()) == check


def has_header(token: str) -> bool:
    """Whether a signed web token starts with an encoded header that names its algorithm."""
    head = token.split(".")[0]
    try:
        return "alg" in json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (ValueError, TypeError):
        return False


#: A private key with its header lines, if any.  In JSON and source code its line breaks are escaped, and its lines may
#: be quoted strings joined by commas or plus signs.
_KEY_BLOCK = (r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"
              r"""(?:(?:[\s"',+]|\\+[nr]?)*+[A-Z][A-Za-z0-9-]*+:\x20*+[^\s\\"']*+)*+"""
              r"""[A-Za-z0-9+/=\s\\"',]++-----END (?:[A-Z]+ )?PRIVATE KEY-----""")

#: Kind, keywords in lower case, the pattern that must start at a hit, and what a match must also pass.
RULES: tuple[tuple[str, tuple[str, ...], re.Pattern, Callable[[re.Match], bool]], ...] = (
    ("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"),
     re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
                .replace("(password|passwd|secret|token|api_?key)", "((?i:password|passwd|secret|token|api_?key))"),
                re.ASCII), lambda m: len(m[2]) >= 8),
    ("access", ("akia",), re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    ("platform", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
     re.compile("(?:gh[pousr]|npm)_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), lambda m: has_checksum(m[0])),
    ("signed", ("eyj",), re.compile(r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", re.ASCII), lambda m: has_header(m[0])),
    ("block", ("-----begin ",), re.compile(_KEY_BLOCK), lambda m: True),
)


#: What a signed token's parts are made of.  If a match fails at one place of such a run, it fails at all later ones.
_PART = re.compile(r"[\w-]*", re.ASCII)


@lru_cache(1)
def _keywords() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for number, (_, words, _, _) in enumerate(RULES):
        for word in words:
            found.add_word(word, (number, len(word)))
    found.make_automaton()
    return found


def secret_spans(text: str, long_hex: bool = True) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each secret, in code points, by start and then by kind.

    Within a kind, matches go from left to right without overlap, as if its
    pattern searched the whole text; matches that fail their check are dropped
    after that.  ``long_hex`` says that a long run of hex digits is possible.
    """
    spans, until = [], [0] * len(RULES)
    # İ is the one character whose lower case is longer.
    for last, (number, size) in _keywords().iter(text.replace("İ", "I").lower()):
        start = last + 1 - size
        if start >= until[number]:
            kind, _, pattern, passes = RULES[number]
            if match := pattern.match(text, start):
                until[number] = match.end()
                if passes(match):
                    spans.append((start, match.end(), kind))
            elif kind == "signed":
                until[number] = _PART.match(text, start).end()
    if long_hex:
        spans += [(*match.span(), "hex") for match in _LONG_HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def _scanned(part: pa.RecordBatch) -> Iterator[tuple[str, list[tuple[int, int, str]]]]:
    """Each text of the batch, null as empty, with its secrets."""
    data, bounds = T.utf8_bytes(part.column("text"))
    starts, ends = T.runs(data, bounds, _HEX_DIGITS)
    holders = set(np.searchsorted(bounds, starts[ends - starts >= 32], "right") - 1)
    for row, text in enumerate(part.column("text").to_pylist()):
        yield text or "", secret_spans(text or "", row in holders)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (kind, start, end) in the order of their places.

    A null or empty text has none.  Ends are exclusive; positions count code points.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in T.text_slices(batches):
            found = [[{"kind": k, "start": a, "end": b} for a, b, k in spans] for _, spans in _scanned(part)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, kind)], ["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>")


def masked(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with each secret, or group of overlapping ones, replaced by MASK."""
    kept, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            kept += [text[at:start], MASK]
        at = max(at, end)
    return "".join(kept) + text[at:] if spans else text


def mask_secrets(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, each secret in ``text`` replaced by MASK; a null text stays null."""
    at = docs.columns.index("text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in T.text_slices(batches):
            clean = [None if text is None else masked(text, spans)
                     for text, (_, spans) in zip(part.column("text").to_pylist(), _scanned(part))]
            yield part.set_column(at, "text", pa.array(clean, part.column("text").type))

    return docs.mapInArrow(run, docs.schema)

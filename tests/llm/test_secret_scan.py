from __future__ import annotations

import base64
import json
import random
import re
import time
import zlib

import pytest

from flightlake.llm import secret_scan as S
from tests.conftest import data_dir

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII)


def plain_search(text: str) -> list[tuple[int, int, str]]:
    found = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(*m.span(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found, key=lambda s: (s[0], S.KINDS.index(s[2])))


def test_basic_kinds_equal_a_plain_search(spark):
    # Made-up texts: pieces of secrets in random order.
    draw = random.Random(2)
    pieces = ["password", "SECRET", "api_key", "apikey", "token", '"', "'", " ", ":", "=", "AKIA", "AKIA1234567890ABCD",
              "abcdef0123456789" * 2, "0a", "hunter2hunter", "short", "\n", "é", "İ", "ſecret", "K", "-", "token=token"]
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randrange(30))) for _ in range(3000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = rows.union(spark.read.parquet(f"{data_dir()}/documents.parquet").selectExpr("doc_id + 10000", "text"))
    texts = {r.doc_id: r.text or "" for r in rows.collect()}
    some = 0
    for r in S.find_secrets(rows).collect():
        spans = [(s.start, s.end, s.kind) for s in r.secrets if s.kind in ("assign", "access", "hex")]
        assert spans == plain_search(texts[r.doc_id]), texts[r.doc_id][:200]
        some += bool(spans)
    assert some > 100


def test_tokens_count_only_with_their_checksum():
    # A made-up token with its checksum, the same with another last letter, and a made-up signed header.
    body = "A1b2" * 7 + "xy"
    check, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        check, digit = divmod(check, 62)
        digits = S._BASE62[digit] + digits
    good = f"ghp_{body}{digits}"
    bad = good[:-1] + ("a" if good[-1] != "a" else "b")
    assert S.secret_spans(f"x {good} {bad}") == [(2, 42, "platform")]
    head = base64.urlsafe_b64encode(json.dumps({"alg": "none"}).encode()).decode().rstrip("=")
    assert [s[2] for s in S.secret_spans(f"{head}.eyJhIjoxfQ.c2ln")] == ["signed"]
    assert S.secret_spans("eyJhIjoxfQ.eyJhIjoxfQ.c2ln") == []
    assert S.masked(f"x {good}!", S.secret_spans(f"x {good}!")) == f"x {S.MASK}!"


def test_private_keys_with_escaped_breaks_and_header_lines():
    # Made-up keys: the lines are no key material.
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    plain = [begin, "TWFkZSB1cA+/" * 4, "bm8ga2V5", end]
    headed = [begin, "Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B2C3D", "", *plain[1:]]
    for lines in (plain, headed):
        for line_break in ("\n", "\r\n", " ", "\\n", "\\r\\n", "\\\\n", '\\n" +\n    "', "',\n '", "\\n\\\n"):
            key = line_break.join(lines)
            text = f'{{"private_key": "{key}\\n", "id": 1}}'
            assert S.masked(text, S.secret_spans(text)) == f'{{"private_key": "{S.MASK}\\n", "id": 1}}', text
        key = json.dumps("\n".join(lines)).replace("/", "\\/").replace("=", "\\u003d")
        assert S.masked(key, S.secret_spans(key)) == f'"{S.MASK}"'
    for text in (f"{begin} ... {end}", f"{begin}\nTWFkZSB1cA", f"{begin}\n(your key)\n{end}"):
        assert S.secret_spans(text) == []


@pytest.mark.parametrize("text", ["eyJ" * 350_000, "eyJa." * 200_000, "eyJa.eyJb" * 110_000, "token" * 200_000,
                                  "password = " * 90_000, "-----BEGIN PRIVATE KEY-----\nA" * 35_000, "AKIA" * 250_000])
def test_a_megabyte_of_near_misses_takes_seconds(text):
    # Made up: beginnings of secrets without an end.
    start = time.perf_counter()
    S.secret_spans(text)
    assert time.perf_counter() - start < 10

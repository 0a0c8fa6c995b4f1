"""Bodies as JSON text, and payload files read at once and as a stream."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from flightlake.sources.feed import scan_payloads

# Made-up bodies; each stands for one way in which text can be JSON or not.
BODIES = {
    '[{"a": 1.50, "b": 1e3, "c": -0.0, "d": 0.10000000000000000001, "e": 123456789012345678901234567890}]':
        [{"a": "1.50", "b": "1e3", "c": "-0.0", "d": "0.10000000000000000001", "e": "123456789012345678901234567890"}],
    '[{"text": "1.50, 7] \\\\", "n": 7, "t": true, "z": null}]': [{"text": "1.50, 7] \\", "n": "7", "t": "true", "z": None}],
    '[{"list": [1.5, {"x": 2}], "n": 1}]': [{"list": '[1.5,{"x":2}]', "n": "1"}],
    '[{"a": "first", "a": 2, "b": 1, "a": "last"}, {"a": 3.0, "a": null}]': [{"a": "last", "b": "1"}, {"a": None}],
    "[]": [],
    '[{"a": NaN}]': None, '[{"a": -Infinity}]': None, '[{"a": 007}]': None, '[{"a": 1.}]': None, "[{1: 2}]": None,
    '[{"a": "\x01"}]': None, '[{"a": 1, "b": "\x02"}]': None, '[{"a": 1}, 2]': None, '{"a": 1}': None, "1": None,
    '[{"a": 1}] 5': None, '[{"a": 1': None, "<html>": None,
}


def test_numbers_keep_their_text_and_the_last_of_repeated_keys_counts(spark):
    rows = [(i, dt.datetime(2025, 1, 1), body) for i, body in enumerate(BODIES)]
    found = scan_payloads(spark.createDataFrame(rows, "payload_id long, landed_at timestamp, body string")).selectExpr(
        "payload_id", "good", "pos", "record", "size(map_keys(record)) as keys").collect()
    for number, (body, want) in enumerate(BODIES.items()):
        got = sorted((r for r in found if r.payload_id == number), key=lambda r: r.pos or 0)
        assert got[0].good == (want is not None), body
        records = [r for r in got if r.pos is not None]
        assert [dict(r.record) for r in records] == (want or []), body
        assert all(len(r.record) == r["keys"] for r in records), body


def land(folder, number: int, body: str, when: dt.datetime) -> None:
    path = folder / f"{number}.json"
    path.write_bytes(body.encode())
    nanoseconds = (when - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1) * 1000
    os.utime(path, ns=(nanoseconds, nanoseconds))

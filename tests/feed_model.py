"""A record-at-a-time model of the feed load, used only as a test oracle.

It walks payloads in landed order and records in array order, exactly as a
single-threaded loader would, so its results state what the distributed
plans must produce.
"""

from __future__ import annotations

import datetime as dt
import json
import re

UTC = dt.timezone.utc
NOW = dt.datetime(2024, 3, 15, 12, 0, tzinfo=UTC)
FALLBACK = NOW.replace(year=2025)

_DATE = r"(?:(?P<y>\d{4})-(?P<m>\d{2})-(?P<d>\d{2})|(?P<y2>\d{4})(?P<m2>\d{2})(?P<d2>\d{2}))"
_TIME = (r"(?:.(?P<H>\d{2})(?::(?P<M>\d{2})(?::(?P<S>\d{2}))?|(?P<M2>\d{2})(?P<S2>\d{2})?)?"
         r"(?:[.,](?P<f>\d+))?(?P<z>Z|[+-]\d{2}(?::?\d{2})?)?)?")
ISO = re.compile("^" + _DATE + _TIME + r"\Z")


def parse_iso(text):
    if not isinstance(text, str):
        return None
    m = ISO.match(text)
    if not m:
        return None
    g = m.groupdict()
    try:
        y, mo, d = int(g["y"] or g["y2"]), int(g["m"] or g["m2"]), int(g["d"] or g["d2"])
        h = int(g["H"] or 0)
        mi = int(g["M"] or g["M2"] or 0)
        s = int(g["S"] or g["S2"] or 0)
        us = int((g["f"] or "")[:6].ljust(6, "0"))
        if h > 23 or mi > 59 or s > 59:
            return None
        tz = UTC
        z = g["z"]
        if z and z != "Z":
            sign = 1 if z[0] == "+" else -1
            digits = z[1:].replace(":", "")
            off = dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:4] or 0))
            tz = dt.timezone(sign * off)
        return dt.datetime(y, mo, d, h, mi, s, us, tzinfo=tz).astimezone(UTC)
    except ValueError:
        return None


def _text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def parse_body(body):
    """The records of a good body as dicts of text (None for JSON null), or None when bad."""
    try:
        value = json.loads(body, parse_float=lambda s: float(s), parse_int=lambda s: int(s))
    except (ValueError, TypeError):
        return None
    if not isinstance(value, list) or any(not isinstance(e, dict) for e in value):
        return None
    return [{k: _text(v) for k, v in e.items()} for e in value]


def code(value):
    return "UNK" if value is None or value == "" else value[:3]


def normalize(rec):
    return dict(
        flight_number=rec.get("OD_FLIGHT_NUMBER", "UNKNOWN"),
        airline_code=code(rec.get("OD_RAL_CODE")),
        airline_name=rec.get("OD_RAL_NAME_EN", "Unknown Airline"),
        plane_code=code(rec.get("OD_RAC_CODE")),
        departure_code=code(rec.get("OD_RAP_CODE_NEXT")),
        arrival_code=code(rec.get("OD_RAP_CODE_DESTINATION")),
        scheduled_departure=parse_iso(rec.get("OD_STD")) or FALLBACK,
        scheduled_arrival=parse_iso(rec.get("OD_RAP_CODE_DESTINATION_STA")) or FALLBACK,
    )


def feed(payload_rows):
    """(good records in feed order as (payload_id, pos, landed_at, record), bad payload ids)."""
    records, bad = [], []
    for p in sorted(payload_rows, key=lambda r: (r["landed_at"], r["payload_id"])):
        recs = parse_body(p["body"])
        if recs is None:
            bad.append(p["payload_id"])
            continue
        for i, r in enumerate(recs):
            records.append((p["payload_id"], i, p["landed_at"], r))
    return records, bad


def _len(s):
    return len(s.rstrip(" "))


def local_rules(n):
    broken = []
    if n["flight_number"] is None:
        broken.append(("not_null", "flight_number"))
    elif _len(n["flight_number"]) > 10:
        broken.append(("length", "flight_number"))
    if _len(n["airline_code"]) > 2:
        broken.append(("length", "iata_code"))
    if n["departure_code"].rstrip(" ") == n["arrival_code"].rstrip(" "):
        broken.append(("different_airports", None))
    if n["scheduled_departure"] > n["scheduled_arrival"]:
        broken.append(("departure_before_arrival", None))
    return broken


def name_rules(n):
    if n["airline_name"] is None:
        return [("not_null", "airline_name")]
    if _len(n["airline_name"]) > 100:
        return [("length", "airline_name")]
    return []


class State:
    def __init__(self, airlines, airports, flights_max):
        self.airlines = {}
        for a in airlines:
            if a["iata_code"] is not None:
                k = a["iata_code"].rstrip(" ")
                self.airlines[k] = min(self.airlines.get(k, a["airline_id"]), a["airline_id"])
        self.airports = {}
        for a in airports:
            if a["iata_code"] is not None:
                k = a["iata_code"].rstrip(" ")
                self.airports[k] = min(self.airports.get(k, a["airport_id"]), a["airport_id"])
        self.next_airline = max([a["airline_id"] for a in airlines] + [0]) + 1
        self.next_airport = max([a["airport_id"] for a in airports] + [0]) + 1
        self.next_flight = flights_max + 1

    def copy(self):
        c = State.__new__(State)
        c.__dict__ = {k: (dict(v) if isinstance(v, dict) else v) for k, v in self.__dict__.items()}
        return c

    def judge(self, n):
        broken = local_rules(n)
        if n["airline_code"].rstrip(" ") not in self.airlines:
            broken += name_rules(n)
        return broken

    def accept(self, n):
        k = n["airline_code"].rstrip(" ")
        if k not in self.airlines:
            self.airlines[k] = self.next_airline
            self.next_airline += 1
        for c in (n["departure_code"], n["arrival_code"]):
            if c.rstrip(" ") not in self.airports:
                self.airports[c.rstrip(" ")] = self.next_airport
                self.next_airport += 1
        fid = self.next_flight
        self.next_flight += 1
        return dict(flight_id=fid, airline_id=self.airlines[k],
                    departure_airport_id=self.airports[n["departure_code"].rstrip(" ")],
                    arrival_airport_id=self.airports[n["arrival_code"].rstrip(" ")])


def seeded(airlines, airports):
    if not any(a["airline_id"] == 1 for a in airlines):
        airlines = airlines + [dict(airline_id=1, iata_code="SA")]
    for i, c in ((1, "SVO"), (2, "LED")):
        if not any(a["airport_id"] == i for a in airports):
            airports = airports + [dict(airport_id=i, iata_code=c)]
    return airlines, airports


def ingest(records, airlines, airports, flights_max):
    """Sequential whole-feed load: (flights, quarantine rows, added airline codes)."""
    airlines, airports = seeded(airlines, airports)
    state = State(airlines, airports, flights_max)
    flights, quarantine = [], []
    for pid, pos, _landed, rec in records:
        n = normalize(rec)
        broken = state.judge(n)
        if broken:
            quarantine += [(pid, pos, r, c) for r, c in broken]
        else:
            flights.append(dict(payload_id=pid, pos=pos, **state.accept(n)))
    return flights, quarantine


def validated(payload_rows, airlines, airports, flights_max):
    """Sequential all-or-nothing load: per payload (accepted, records, bad_records)."""
    airlines, airports = seeded(airlines, airports)
    state = State(airlines, airports, flights_max)
    out = {}
    for p in sorted(payload_rows, key=lambda r: (r["landed_at"], r["payload_id"])):
        recs = parse_body(p["body"])
        if recs is None:
            out[p["payload_id"]] = (False, None, None)
            continue
        trial, bad = state.copy(), 0
        for rec in recs:
            n = normalize(rec)
            if trial.judge(n):
                bad += 1
            else:
                trial.accept(n)
        if bad == 0:
            state = trial
        out[p["payload_id"]] = (bad == 0, len(recs), bad)
    return out


def validated_stop_at_first(payload_rows, airlines, airports, flights_max):
    """Sequential all-or-nothing load that ends at the first rejected payload:
    per payload (status, records, bad_records), and the flights appended."""
    airlines, airports = seeded(airlines, airports)
    state = State(airlines, airports, flights_max)
    out, flights, stopped = {}, [], False
    for p in sorted(payload_rows, key=lambda r: (r["landed_at"], r["payload_id"])):
        pid, recs = p["payload_id"], parse_body(p["body"])
        size = None if recs is None else len(recs)
        if stopped:
            out[pid] = ("not_attempted", size, None)
            continue
        if recs is None:
            out[pid], stopped = ("rejected", None, None), True
            continue
        trial, bad, added = state.copy(), 0, []
        for pos, rec in enumerate(recs):
            n = normalize(rec)
            if trial.judge(n):
                bad += 1
            else:
                added.append(dict(payload_id=pid, pos=pos, **trial.accept(n)))
        if bad == 0:
            state = trial
            flights += added
            out[pid] = ("loaded", size, 0)
        else:
            out[pid], stopped = ("rejected", size, bad), True
    return out, flights

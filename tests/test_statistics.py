"""Peak hours, column profiles and delay forecasts compared with plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from flightlake.plans import jobs
from flightlake.plans.delay_forecast import forecast_delays
from flightlake.plans.zone_profile import profile_zone
from flightlake.tables import read_table
from tests.conftest import data_dir

START = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request) -> str:
    return data_dir(request.param)


def first_loads(rows: list[dict]) -> list[dict]:
    first = {}
    for r in sorted(rows, key=lambda r: r["flight_id"]):
        first.setdefault((r["flight_number"], r["scheduled_departure"]), r)
    return list(first.values())


def test_peak_hours_equal_a_search_from_every_movement(spark, folder):
    moves = defaultdict(list)
    for f in first_loads([r.asDict() for r in read_table(spark, folder, "flights").collect()]):
        if (f["status"] or "").strip(" ").lower() != "cancelled":
            moves[f["departure_airport_id"]].append((f["scheduled_departure"], 1))
            moves[f["arrival_airport_id"]].append((f["scheduled_arrival"], 0))
    want = {}
    for airport, all_of_it in moves.items():
        for start, _ in sorted(all_of_it):
            hour = [kind for time, kind in all_of_it if start <= time < start + dt.timedelta(hours=1)]
            best = want.get((airport, start.date()))
            if best is None or len(hour) > best[2]:
                of_day = sum(time.date() == start.date() for time, _ in all_of_it)
                want[airport, start.date()] = (of_day, start, len(hour), sum(hour), len(hour) - sum(hour))
    got = jobs.peak_hours_of_airports(spark, folder).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in got} == want and len(got) == len(want)


def text_of(value) -> str | None:
    if isinstance(value, dt.datetime):
        return value.isoformat(" ").rstrip("0").rstrip(".") if value.microsecond else value.isoformat(" ")
    return None if value is None else str(value)


def test_every_column_is_profiled_exactly(spark, folder, tmp_path):
    names = ("airlines", "aircraft_types", "flight_schedules", "flight_status_history")
    want = {}
    for name in names:
        table = read_table(spark, folder, name)
        table.write.parquet(f"{tmp_path}/{name}")
        rows = table.collect()
        for c in table.columns:
            counts = Counter(r[c] for r in rows)
            nulls = counts.pop(None, 0)
            top = min(counts, key=lambda v: (-counts[v], v), default=None)
            want[name, c] = (len(rows), nulls, len(counts), text_of(min(counts, default=None)),
                             text_of(max(counts, default=None)), text_of(top), counts.get(top, 0))
    got = profile_zone(spark, str(tmp_path)).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in got} == want and len(got) == len(want)


def test_profile_of_an_empty_table_and_of_times_in_another_zone(spark, tmp_path):
    spark.createDataFrame([], "id long, tags map<string,string>").write.parquet(f"{tmp_path}/empty")
    instants = spark.sql("select timestamp'2025-01-01 00:30:00.250Z' as t, map('a', 1) as `odd.name`, array(2, 1) as list")
    instants.write.parquet(f"{tmp_path}/instants")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = {(r.table_name, r.column_name): r for r in profile_zone(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(got["empty", "id"][2:]) == (0, 0, 0.0, None, None, None, 0) and ("empty", "tags") in got
    assert got["instants", "t"].top_value == "2025-01-01 00:30:00.25" and len(got) == 5
    assert got["instants", "odd.name"].top_count == 1


def flights_with_delays(spark, delay: str):
    """Made-up flights from March to June 2025 whose delay in minutes follows ``delay``."""
    return spark.range(6000).selectExpr(
        "id as flight_id", "cast(id as string) as flight_number", "id % 23 as airline_id",
        "id * 7 % 31 as departure_airport_id",
        "timestamp'2025-03-01 00:00:00Z' + make_dt_interval(0, 0, cast(id * 29 as int)) as scheduled_departure"
    ).withColumn("actual_departure", F.expr(f"scheduled_departure + make_dt_interval(0, 0, cast({delay} as int))"))


@pytest.mark.parametrize("delay", ["airline_id * 3 - 9", "departure_airport_id * 2", "hour(scheduled_departure) - 5",
                                   "airline_id * 3 + departure_airport_id * 5"])
def test_forecast_finds_what_decides_the_delay(spark, delay):
    rows = forecast_delays(flights_with_delays(spark, delay), START).collect()
    errors = [abs(r.actual_delay - r.predicted_delay) for r in rows]
    middle = median(r.actual_delay for r in rows)
    plain = [abs(r.actual_delay - middle) for r in rows]
    assert len(rows) > 2500 and sum(errors) <= (0 if "+" not in delay else sum(plain) / 4)


def test_forecast_does_not_learn_noise_or_look_ahead(spark, folder):
    flights = read_table(spark, folder, "flights")
    rows = forecast_delays(flights, START).collect()
    known = [r for r in first_loads([r.asDict() for r in flights.collect()])]
    start = START.replace(tzinfo=None)
    assert {r.flight_id for r in rows} == {f["flight_id"] for f in known if f["scheduled_departure"] >= start}
    learned = [(f["actual_departure"] - f["scheduled_departure"]).total_seconds() / 60 for f in known
               if f["scheduled_departure"] < start and f["actual_departure"] and f["actual_departure"] < start]
    flown = [r for r in rows if r.actual_delay is not None]
    constant = median(learned)
    assert sum(abs(r.actual_delay - r.predicted_delay) for r in flown) <= 1.05 * sum(
        abs(r.actual_delay - constant) for r in flown)
    coming = F.col("scheduled_departure") >= F.lit(START)
    changed = flights.withColumns({"actual_departure": F.when(~coming, F.col("actual_departure")), "status": F.lit("?")})
    assert {r.flight_id: r.predicted_delay for r in forecast_delays(changed, START).collect()} == {
        r.flight_id: r.predicted_delay for r in rows}
    unflown = forecast_delays(flights.withColumn("actual_departure", F.lit(None).cast("timestamp")), START)
    assert unflown.where("predicted_delay = 0").count() == len(rows)

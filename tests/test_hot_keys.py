"""Operators that split hot keys, checked against brute force on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from flightlake.operators.changes import distinct_updates, status_steps
from flightlake.operators.lookups import reloaded_flights

STATUSES = ["scheduled", "delayed", "boarding", "departed", "cancelled", None]


def test_status_steps_with_a_hot_flight(spark):
    rng = random.Random(7)
    flights = [(f, rng.choice(STATUSES[:-1])) for f in range(1, 9)]
    # Made-up updates: flight 1 holds about half of them; flight 99 is not stored.
    updates = []
    for seq in rng.sample(range(1, 400), 120):
        fid = 1 if rng.random() < 0.5 else rng.choice([2, 3, 4, 5, 6, 7, 8, 99])
        updates.append((seq, fid, rng.choice(STATUSES)))
    fdf = spark.createDataFrame(flights, "flight_id long, status string")
    udf = spark.createDataFrame(updates, "seq long, flight_id long, status string")
    stored = dict(flights)
    want, last = {}, {}
    for seq, fid, status in sorted(updates):
        if fid not in stored:
            continue
        want[seq] = last[fid] if fid in last else stored[fid]
        last[fid] = status
    for buckets in (1, 3, 16):
        got = {r.seq: r.previous for r in status_steps(fdf, udf, buckets=buckets).collect()}
        assert got == want, buckets


def test_status_steps_shuffle_the_updates_once(spark):
    flights = spark.createDataFrame([(1, "scheduled")], "flight_id long, status string")
    # Made-up updates: one comes twice and one has no flight.
    updates = spark.createDataFrame(
        [(1, 1, "delayed", None), (1, 1, "delayed", None), (2, None, "boarding", None), (3, 1, "departed", None)],
        "seq long, flight_id long, status string, status_time timestamp")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows shared shuffles before it runs
    try:
        steps = status_steps(flights, distinct_updates(updates))
        assert steps._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(seq#") == 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert {r.seq: r.previous for r in steps.collect()} == {1: "scheduled", 3: "delayed"}
    # The status before an update is unknown if it follows one without a place.
    updates = updates.unionByName(updates.limit(1).withColumn("seq", F.lit(None).cast("long")))
    assert {r.seq: r.previous for r in status_steps(flights, distinct_updates(updates)).collect()} == {1: None, 3: "delayed"}


def test_reloaded_flights_groups_nulls_and_hot_keys(spark):
    t = dt.datetime(2025, 3, 1, 8, 0)
    rows = [(i, "UNKNOWN", t) for i in range(10, 40)]          # one key held by most rows
    rows += [(5, "AB 1", t), (6, "AB 1", t), (7, "AB 2", t)]
    rows += [(50, None, t), (51, None, t), (52, "AB 3", None), (53, "AB 3", None), (54, None, None)]
    df = spark.createDataFrame(rows, "flight_id long, flight_number string, scheduled_departure timestamp")
    kept = {}
    for fid, num, dep in rows:
        kept[(num, dep)] = min(kept.get((num, dep), fid), fid)
    want = sorted((fid, kept[(num, dep)]) for fid, num, dep in rows if fid != kept[(num, dep)])
    got = sorted((r.flight_id, r.kept_flight_id) for r in reloaded_flights(df).collect())
    assert got == want

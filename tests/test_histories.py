"""Versions of dimension rows, changes between snapshots and merged feeds, compared with plain Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flightlake.operators.compare import snapshot_changes, table_changes
from flightlake.operators.versions import row_versions
from flightlake.plans import jobs
from flightlake.spec import SPECS
from flightlake.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request) -> str:
    return data_dir(request.param)


def test_dimension_history_equals_a_replay(spark, folder):
    want = {}
    for name, updates in jobs.DIMENSION_UPDATES.items():
        key = SPECS[name].primary_key
        stored = read_table(spark, folder, name)
        attributes = [c for c in stored.columns if c not in (key, "created_at", "updated_at")]
        versions = {r[key]: [(None, [r[c] for c in attributes])] for r in stored.collect()}
        steps = {r.seq: r for r in read_table(spark, folder, updates).collect()}
        for _, r in sorted(steps.items()):
            values = [r[c] for c in attributes]
            if r[key] in versions and versions[r[key]][-1][1] != values:
                versions[r[key]].append((r.received_at, values))
        for row, found in versions.items():
            for i, (since, values) in enumerate(found):
                until = found[i + 1][0] if i + 1 < len(found) else None
                want[name, row, i + 1] = {"valid_from": since, "valid_to": until} | dict(zip(attributes, values))
    got = jobs.dimension_versions(spark, folder).collect()
    assert len(got) == len(want) and {tuple(r[:3]) for r in got} == set(want)
    for r in got:
        wanted = want[tuple(r[:3])]
        assert {c: v for c, v in r.asDict().items() if c in wanted} == wanted
        assert all(v is None for c, v in r.asDict().items() if c not in wanted and c not in ("table_name", "row_id", "version"))


def test_one_row_may_have_most_of_the_updates(spark):
    states = spark.range(4000).selectExpr("if(id % 4 = 0, id, 1) as k", "if(id < 4, null, id) as seq",
                                          "timestamp_seconds(id) as at", "id div 8 as v").where("seq is not null or k != 1")
    first = spark.sql("select 1L as k, cast(null as long) as seq, timestamp_seconds(0) as at, -1L as v")
    rows = row_versions(states.unionByName(first), ["k"], "seq", "at", ["v"]).where("k = 1").orderBy("version").collect()
    assert [r.version for r in rows] == list(range(1, len(rows) + 1)) and len(rows) == 501
    assert all(a.valid_to == b.valid_from for a, b in zip(rows, rows[1:])) and rows[-1].valid_to is None


def test_snapshot_changes_and_their_laws(spark, folder):
    earlier = {n: read_table(spark, folder, n) for n in ("flights", "flight_status_history")}
    keys = {n: SPECS[n].primary_key for n in earlier}
    later = {"flights": earlier["flights"].where("flight_id % 10 != 0").withColumns({
                 "status": F.when(F.col("flight_id") % 7 == 0, F.upper("status")).otherwise(F.col("status")),
                 "updated_at": F.when(F.col("flight_id") % 5 == 0, None).otherwise(F.col("updated_at"))}),
             "flight_status_history": earlier["flight_status_history"].where("status_history_id % 3 != 0")}
    want = []
    for name, key in keys.items():
        old, new = ({r[key]: r.asDict() for r in side[name].collect()} for side in (earlier, later))
        for k in old.keys() | new.keys():
            if k not in new:
                want.append((name, k, "removed", None))
            elif changed := [c for c in old[k] if old[k][c] != new[k][c]]:
                want.append((name, k, "changed", changed))
    found = [tuple(r) for r in snapshot_changes(earlier, later, keys).collect()]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    swapped = {tuple(r[:3]) for r in snapshot_changes(later, earlier, keys).collect()}
    assert swapped == {(t, k, {"removed": "added"}.get(c, c)) for t, k, c, _ in want}
    assert snapshot_changes(earlier, earlier, keys).count() == 0


def test_a_row_of_nulls_is_still_a_row(spark):
    rows = "id long, a string, b array<int>"
    before = spark.createDataFrame([(1, None, None), (2, None, [1]), (2, None, [1])], rows)
    after = spark.createDataFrame([(2, None, [1, 2]), (3, None, None)], rows)
    assert sorted(map(tuple, table_changes(before, after, "id").collect())) == [
        (1, "removed", None), (2, "changed", ["b"]), (3, "added", None)]

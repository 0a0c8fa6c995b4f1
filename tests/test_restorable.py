"""What a restore takes and refuses, compared with inserting the rows one by one."""

from __future__ import annotations

import re

import pytest

from flightlake.operators import keys as key_operators
from flightlake.plans.restorable import code_holders, write_restorable
from flightlake.spec import OPERATIONAL
from flightlake.tables import read_table
from tests.conftest import data_dir

CHECKS = {"different_airports": ("departure_airport_id", "arrival_airport_id", lambda a, b: a != b),
          "departure_before_arrival": ("scheduled_departure", "scheduled_arrival", lambda a, b: a <= b),
          "valid_date_range": ("effective_from", "effective_until", lambda a, b: a <= b)}
CLOCK = re.compile(r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?", re.ASCII)


def own_faults(spec, row) -> set[tuple]:
    faults = {("not_null", c) for c in spec.not_null if row[c] is None}
    faults |= {("length", c) for c, width, _ in spec.widths if row[c] is not None and len(row[c].rstrip(" ")) > width}
    faults |= {("type", c) for c in spec.time_of_day if row[c] is not None and not CLOCK.fullmatch(row[c])}
    for rule, (a, b, holds) in CHECKS.items():
        if a in spec.columns and b in spec.columns and None not in (row[a], row[b]) and not holds(row[a], row[b]):
            faults.add((rule, None))
    return faults


def insert_one_by_one(tables: dict[str, list]) -> tuple[set, dict[str, set]]:
    """Refusals, and the keys of the rows taken from each table."""
    refused, taken = set(), {}
    for spec in OPERATIONAL:
        key, codes = spec.primary_key, set()
        rows = set(tables[spec.name])
        keys = [r[key] for r in rows]
        taken[spec.name] = set()
        for row in sorted(rows, key=lambda r: (r[key] is not None, r[key] or 0)):
            faults = own_faults(spec, row)
            if row[key] is None or keys.count(row[key]) > 1:
                faults.add(("primary_key", key))
            faults |= {("foreign_key", f.column) for f in spec.foreign_keys
                       if row[f.column] is not None and row[f.column] not in taken[f.parent]}
            held = {(c, row[c].rstrip(" ") if fixed else row[c]) for c, fixed in spec.unique if row[c] is not None}
            faults |= {("unique", c) for c, _ in held & codes}
            if faults:
                refused |= {(spec.name, rule, column, row[key]) for rule, column in faults}
            else:
                taken[spec.name].add(row[key])
                codes |= held
    return refused, taken


def test_a_refused_row_blocks_no_code(spark):
    """A chain in which each row shares a code with the next, and one code that a third of all rows claim."""
    chain = [(i, column, f"c{(i + shift) // 2}") for i in range(12) for column, shift in (("iata", 0), ("icao", 1))]
    crowd = [(100 + i, "iata", "hot") for i in range(500)] + [(100 + i, "icao", f"own{i}") for i in range(500)]
    holders = code_holders(spark.createDataFrame(chain + crowd, "row_key long, column_name string, code string"))
    assert {r.row_key for r in holders.select("row_key").distinct().collect()} == {0, 2, 4, 6, 8, 10, 100}


@pytest.mark.parametrize("limit", [2_000_000, 0])
def test_whole_rows_are_not_sorted_to_meet_keys(spark, tmp_path, monkeypatch, limit):
    """However many keys are repeated or refused, and however little Spark would broadcast by itself."""
    joins, join = [], type(spark.range(1)).join

    def noted(self, other, *args):
        joined = join(self, other, *args)
        if {"status_time", "previous_status"} & set(self.columns) or "airline_name" in self.columns:
            joins.append(joined._jdf.queryExecution().executedPlan().toString())
        return joined

    monkeypatch.setattr(key_operators.bounded_broadcast, "__defaults__", (limit,))
    monkeypatch.setattr(type(spark.range(1)), "join", noted)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tables = {s.name: read_table(spark, data_dir("sf0.001"), s.name) for s in OPERATIONAL}
        write_restorable(spark, tables, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert joins and not [plan for plan in joins if "SortMergeJoin" in plan]

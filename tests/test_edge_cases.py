"""Cases at the edges: malformed bodies, chains of payloads, taken seed ids, paths with blanks, odd time texts."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from flightlake.functions.codes import truncate_code
from flightlake.functions.timestamps import with_instants
from flightlake.plans import jobs
from flightlake.plans.validated_load import plan_validated_load
from flightlake.session import DEFAULT_NOW
from flightlake.sources.feed import _quote_numbers, classify_payloads, scan_payloads
from flightlake.store import StoredTable
from flightlake.tables import read_table, read_tables
from tests.conftest import data_dir, rows_of_spark


@pytest.fixture(scope="module")
def tables(spark):
    return read_tables(spark, data_dir("sf0.001"), jobs.FEED_TABLES)


def payloads(spark, bodies: list[str]):
    landed = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, landed + dt.timedelta(minutes=i), body) for i, body in enumerate(bodies)],
                                 "payload_id long, landed_at timestamp, body string")


def test_only_one_whole_array_is_a_good_body(spark):
    # Made-up bodies: the first four are good.
    bodies = ['[]', ' [{"a": "1"}]\n', '[{"a": null}, {}]', '[{"a": "]} x"}]', '[{"a": 1}][{"b": 2}]', '[{"a": 1}] x ]',
              "[{'a': 1}]", '[{"a": 1}]}, {"b": [1]', '[{"a": 1}, null]', '[1]', '{"a": 1}', '"[]"', '[{"a": 1}', '', '[[]]',
              '[{"a": 1}],"end":1,"x":[1]']
    found = {r.payload_id: r.good for r in classify_payloads(payloads(spark, bodies)).collect()}
    assert [i for i in found if found[i]] == [0, 1, 2, 3], found


def test_numbers_are_marked_only_where_the_parser_would_change_them(spark):
    # Made-up bodies and the text of the number in each.
    numbers = {"6209": False, "-17": False, "1.50": True, "1e3": True, "-0": True, "9" * 1100: True}
    bodies = payloads(spark, ['[{"a": %s, "b": [%s]}]' % (n, n) for n in numbers])
    marked = bodies.select("payload_id", (_quote_numbers(F.col("body")) != F.col("body")).alias("marked"))
    assert [r.marked for r in marked.orderBy("payload_id").collect()] == list(numbers.values())
    found = [r.record for r in scan_payloads(bodies).orderBy("payload_id").collect()]
    assert found == [{"a": n, "b": f"[{n}]"} for n in numbers]


def record(code: str, name: str | None) -> dict:
    return {"OD_FLIGHT_NUMBER": "1", "OD_RAL_CODE": code, "OD_RAL_NAME_EN": name, "OD_RAC_CODE": "x",
            "OD_RAP_CODE_NEXT": "AAA", "OD_RAP_CODE_DESTINATION": "BBB", "OD_STD": "2025-01-01T10:00",
            "OD_RAP_CODE_DESTINATION_STA": "2025-01-01T11:00"}


def test_payloads_fall_with_the_code_that_none_of_them_names(spark, tables):
    # Made-up codes.  Twelve payloads need "!0", which nobody names; then each payload of a chain names a code that
    # the next one needs, and the chain breaks at its first link.
    bodies = [[record("!0", None)] for _ in range(12)]
    bodies += [[record("!0", None), record("!1", "One")], [record("!1", None), record("!2", "Two")],
               [record("!2", None)], [record("!3", "Three")], [record("!3", None)]]
    result = plan_validated_load(payloads(spark, [json.dumps(b) for b in bodies]), tables, DEFAULT_NOW)
    found = {r.payload_id: r.accepted for r in result.outcome.collect()}
    assert [i for i in found if found[i]] == [15, 16]


def test_added_airports_are_appended_once(spark, tmp_path):
    folder, out = data_dir("sf0.001"), str(tmp_path / "run")
    added = jobs.new_arrival_airports(spark, folder, out=out)
    assert added.count() > 0
    grown = StoredTable(spark, "airports", out, f"{folder}/airports.parquet").read()
    assert grown.count() == added.count() + read_table(spark, folder, "airports").count()
    again = tmp_path / "again"
    again.mkdir()
    grown.write.parquet(str(again / "airports.parquet"))
    (again / "feed_payloads.parquet").symlink_to(f"{folder}/feed_payloads.parquet")
    assert jobs.new_arrival_airports(spark, str(again)).count() == 0


def test_rejections_and_seed_clashes_are_written(spark, tmp_path):
    folder = data_dir("sf0.001")
    found = jobs.feed_rejections(spark, folder, out=str(tmp_path / "a"))
    assert rows_of_spark(found) == rows_of_spark(spark.read.parquet(str(tmp_path / "a" / "feed_quarantine")).drop("batch"))
    jobs.seeded_aircrafts(spark, folder, out=str(tmp_path / "b"))
    assert StoredTable(spark, "seed_clashes", str(tmp_path / "b")).read().count() == 1


def test_time_texts_are_read_as_iso_8601(spark):
    texts = ["2025-03-01T10:00+19:00", "2025-03-01\n10:00", "0000-01-01", "20250301T1000-2359", "2025-03-01T10:00:00.5Z",
             "2025-03-01T10:00+24:00", "2025-02-29", "2025-03-01T10+03", "2025-03-01 10:00:00,1234567", "n/a",
             "2025-03-01T10:00\n", "2024-02-29", "2025-03-01T24:00:01", "2025-03-01T1060", "2025-03-01T10:00-05:30"]

    def expected(text: str):
        try:
            found = dt.datetime.fromisoformat(text)
        except ValueError:
            return None
        return found.replace(tzinfo=found.tzinfo or dt.timezone.utc).timestamp()

    rows = spark.createDataFrame([(t,) for t in texts], "value string")
    found = with_instants(rows, {"parsed": F.col("value")}, keep=["value"]).select(
        "value", (F.unix_micros("parsed") / 1e6).alias("seconds"))
    assert {r["value"]: r["seconds"] for r in found.collect()} == {t: expected(t) for t in texts}


def test_codes_are_cut_and_never_empty(spark):
    codes = {"ABCD": "ABC", "A": "A", "  ": "  ", "": "UNK", None: "UNK"}
    rows = spark.createDataFrame([(c,) for c in codes], "code string")
    assert {r.code: r.cut for r in rows.select("code", truncate_code(F.col("code")).alias("cut")).collect()} == codes


def test_dimension_corrections(spark):
    folder = data_dir("sf0.001")
    found = {(r.table_name, r.row_id): r for r in jobs.dimensions_after_updates(spark, folder).collect()}
    rows = 0
    for name, key, source in (("airlines", "airline_id", "airline_updates"), ("airports", "airport_id", "airport_updates"),
                              ("aircraft_types", "aircraft_type_id", "aircraft_type_updates"),
                              ("aircrafts", "aircraft_id", "aircraft_updates")):
        last = {r[key]: r.asDict() for r in read_table(spark, folder, source).orderBy("seq").collect()}
        for stored in read_table(spark, folder, name).collect():
            new, row = last.get(stored[key]), found[name, stored[key]].asDict()
            rows += 1
            for column in set(stored.asDict()) - {key, "updated_at"}:
                expected = new[column] if new and column != "created_at" else stored[column]
                assert row[column] == expected, (name, stored[key], column)
            assert (row["updated_at"] != stored["updated_at"]) == bool(new)
    assert rows == len(found)

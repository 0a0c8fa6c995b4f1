"""Key operations on dimension tables: existence, insert-if-absent, first-wins, lookups, seeds.

Codes declared ``CHAR(n)`` compare ignoring trailing blanks (case and leading
blanks count), as the database compares blank-padded values.  Stored rows are
never changed: every operation here only adds rows whose key is unseen.
"""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.functions.codes import fixed_width_key, pad_fixed
from flightlake.operators.sequence import max_id, ranked
from flightlake.session import literal_rows
from flightlake.spec import AIRCRAFT_TYPES, AIRCRAFTS

KEY = "_key"

# Dimension lookups broadcast only below this many rows; larger ones shuffle.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows, else unchanged."""
    size = df.limit(max_rows + 1).count()
    return F.broadcast(df) if size <= max_rows else df


def code_lookup(table: DataFrame, code: str, id_column: str, id_alias: str | None = None) -> DataFrame:
    """One row per stored code (trailing blanks ignored): the smallest id holding it."""
    return (table.filter(F.col(code).isNotNull())
            .groupBy(fixed_width_key(F.col(code)).alias(KEY))
            .agg(F.min(id_column).alias(id_alias or id_column)))


def key_exists(candidates: DataFrame, code: str, table: DataFrame, table_code: str) -> DataFrame:
    """Each distinct candidate code with ``exists``: whether ``table`` holds it.

    A null code never matches.
    """
    stored = code_lookup(table, table_code, table.columns[0], "_stored_id")
    distinct = candidates.select(code).distinct()
    return (distinct.join(bounded_broadcast(stored), fixed_width_key(F.col(code)) == F.col(KEY), "left")
            .select(code, F.col("_stored_id").isNotNull().alias("exists")))


def first_by_order(df: DataFrame, key: str | Column, order: list[str], values: list[str]) -> DataFrame:
    """One row per non-null key: ``values`` of the row first in ``order``.

    Partial aggregation runs before the shuffle, so a key held by a third of
    all rows costs one small record per task.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    order_struct = F.struct(*[F.col(c) for c in order])
    keep = F.struct(*[F.col(c) for c in dict.fromkeys(order + values)])
    return (df.filter(key_col.isNotNull())
            .groupBy(key_col.alias(KEY))
            .agg(F.min_by(keep, order_struct).alias("_first"))
            .select(KEY, "_first.*"))


def dedup_first_wins(normalized: DataFrame, key: str = "airline_code",
                     values: tuple[str, ...] = ("airline_name",)) -> DataFrame:
    """For each exact key value, the earliest record in feed order and its values (nulls kept)."""
    first = first_by_order(normalized, key, ["landed_at", "payload_id", "pos"], list(values))
    return first.withColumnRenamed(KEY, key).select(key, "payload_id", "pos", *values)


def insert_if_absent(target: DataFrame, candidates: DataFrame, key: str, id_column: str,
                     order: list[str], columns: list[str] | None = None,
                     pads: dict[str, int] | None = None, start: int | None = None) -> DataFrame:
    """Rows to add to ``target``: one per candidate key it does not hold, first candidate winning.

    Keys compare ignoring trailing blanks; null keys are never added.  New ids
    follow the order of first appearance, after the largest stored id (or
    ``start``).  ``pads`` blank-pads fixed-width codes of the written rows.
    Applying the result and running again adds nothing.
    """
    columns = columns or [c for c in target.columns]
    values = [c for c in columns if c != id_column and c in candidates.columns]
    stored = target.filter(F.col(key).isNotNull()).select(fixed_width_key(F.col(key)).alias(KEY))
    # One row per key goes into the join, so a code that a third of all candidates hold is no hot key there.
    first = first_by_order(candidates, fixed_width_key(F.col(key)), order, values).join(stored, KEY, "left_anti")
    base = max_id(target, id_column) if start is None else start
    numbered = ranked(first, order, id_column, base)
    out = []
    for c in columns:
        if c == id_column:
            out.append(F.col(id_column))
        elif pads and c in pads:
            out.append(pad_fixed(F.col(c), pads[c]).alias(c))
        elif c in values:
            out.append(F.col(c))
        else:
            out.append(F.lit(None).cast(target.schema[c].dataType).alias(c))
    return numbered.select(*out)


def resolve_codes(records: DataFrame, airlines: DataFrame, airports: DataFrame,
                  airline_code: str = "airline_code", departure_code: str = "departure_code",
                  arrival_code: str = "arrival_code") -> DataFrame:
    """``records`` plus airline_id, departure_airport_id and arrival_airport_id looked up by code.

    Codes compare ignoring trailing blanks; the smallest id wins when a code is
    stored twice, and an unknown code gives null.  Every record keeps its row.
    """
    airline_ids = bounded_broadcast(code_lookup(airlines, "iata_code", "airline_id"))
    airport_ids = bounded_broadcast(code_lookup(airports, "iata_code", "airport_id"))
    out = records
    for code, target, lookup, id_col in (
            (airline_code, "airline_id", airline_ids, "airline_id"),
            (departure_code, "departure_airport_id", airport_ids, "airport_id"),
            (arrival_code, "arrival_airport_id", airport_ids, "airport_id")):
        side = lookup.select(F.col(KEY).alias("_k_" + target), F.col(id_col).alias(target))
        out = (out.join(side, fixed_width_key(F.col(code)) == F.col("_k_" + target), "left")
               .drop("_k_" + target))
    return out


# The loader's seed rows, added before any feed record.
SEED_AIRLINE = dict(airline_id=1, airline_name="Sample Airline", iata_code="SA", icao_code="SMP",
                    country="Unknown", headquarters="Unknown HQ", founded_year=2000)
SEED_AIRCRAFT_TYPE = dict(aircraft_type_id=1, model_name="Boeing 737", manufacturer="Boeing",
                          capacity=215, max_range_km=5400, cruise_speed_kmh=850, length_m="39.50",
                          wingspan_m="34.30", height_m="12.50", mtow_kg=78500, engine_count=2,
                          engine_type="Turbofan")
SEED_AIRCRAFT = dict(aircraft_id=1, registration_number="N4 321", aircraft_type_id=1, airline_id=1,
                     status="active")
SEED_AIRPORTS = (
    dict(airport_id=1, airport_name="Sheremetyevo Airport", code="SVO", city="Moscow", country="Russia"),
    dict(airport_id=2, airport_name="Pulkovo Airport", code="LED", city="Saint Petersburg",
         country="Russia"),
)


# What a seed row has where its caller states nothing.
AIRLINE_DEFAULTS = dict(airline_name="Unknown Airline", iata_code="UNK", icao_code="UNK", country="Unknown",
                        headquarters="Unknown", founded_year=2000)
AIRCRAFT_TYPE_DEFAULTS = dict(model_name="Unknown Model", manufacturer="Unknown Manufacturer", capacity=0,
                              max_range_km=0, cruise_speed_kmh=0, length_m=0, wingspan_m=0, height_m=0, mtow_kg=0,
                              engine_count=0, engine_type="Unknown")
AIRPORT_DEFAULTS = dict(airport_name="Unknown Airport", city="Unknown", country="Unknown")


def _decimal(value) -> Decimal:
    """Round half up to two places; the column type rejects anything of 10,000 or more."""
    d = Decimal(str(value)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    if abs(d) >= Decimal("10000"):
        raise ValueError(f"{value} does not fit numeric(6,2)")
    return d


def _seed_frame(table: DataFrame, rows: list[dict], now: dt.datetime) -> DataFrame:
    spark = table.sparkSession
    fields = table.schema.fields
    stamp = now.astimezone(dt.timezone.utc)
    data = [tuple(stamp if f.name in ("created_at", "updated_at") else r.get(f.name) for f in fields)
            for r in rows]
    return literal_rows(spark, data, table.schema)


def _add_absent(table: DataFrame, seeds: DataFrame, key: str) -> DataFrame:
    stored = table.select(key).filter(F.col(key).isNotNull()).distinct()
    return table.unionByName(seeds.join(stored, key, "left_anti"))


def seed_airlines(airlines: DataFrame, now: dt.datetime, seeds: tuple[dict, ...] = (SEED_AIRLINE,)) -> DataFrame:
    """The airlines table with each seed added when its ``airline_id`` is absent.

    A seed is a dict with the id; attributes that it does not state take ``AIRLINE_DEFAULTS``.
    """
    rows = [AIRLINE_DEFAULTS | seed for seed in seeds]
    return _add_absent(airlines, _seed_frame(airlines, rows, now), "airline_id")


def seed_aircraft_types(aircraft_types: DataFrame, now: dt.datetime,
                        seeds: tuple[dict, ...] = (SEED_AIRCRAFT_TYPE,)) -> DataFrame:
    """The aircraft types table with each seed added when its ``aircraft_type_id`` is absent.

    Attributes that a seed does not state take ``AIRCRAFT_TYPE_DEFAULTS``;
    measures are rounded to two places, and one of 10,000 or more is an error.
    """
    rows = [AIRCRAFT_TYPE_DEFAULTS | seed for seed in seeds]
    for row in rows:
        row.update({c: _decimal(row[c]) for c in AIRCRAFT_TYPES.decimals})
    return _add_absent(aircraft_types, _seed_frame(aircraft_types, rows, now), "aircraft_type_id")


def seed_aircrafts(aircrafts: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(table, clashes): the seed aircraft is added when its registration is absent.

    The test is on the registration, not the id.  When the registration is
    absent but the seed's id is taken, the seed would break the primary key:
    it is not added and comes back in ``clashes`` as (table_name, rule,
    column_name, row_key).
    """
    seeds = _seed_frame(aircrafts, [SEED_AIRCRAFT], now)
    absent = seeds.join(aircrafts.select("registration_number").distinct(), "registration_number",
                        "left_anti")
    taken = aircrafts.select("aircraft_id").filter(F.col("aircraft_id").isNotNull()).distinct()
    clashes = absent.join(taken, "aircraft_id", "left_semi").select(
        F.lit(AIRCRAFTS.name).alias("table_name"), F.lit("primary_key").alias("rule"),
        F.lit(AIRCRAFTS.primary_key).alias("column_name"), F.col("aircraft_id").alias("row_key"))
    added = absent.join(taken, "aircraft_id", "left_anti").select(*aircrafts.columns)
    return aircrafts.unionByName(added), clashes


def seed_airports(airports: DataFrame, now: dt.datetime, seeds: tuple[dict, ...] = SEED_AIRPORTS) -> DataFrame:
    """The airports table with each seed added when its ``airport_id`` is absent.

    A seed has the id and a ``code``, which fills both code columns; what else
    it does not state takes ``AIRPORT_DEFAULTS``.
    """
    rows = [AIRPORT_DEFAULTS | seed | dict(iata_code=seed["code"], icao_code=seed["code"].ljust(4)) for seed in seeds]
    return _add_absent(airports, _seed_frame(airports, rows, now), "airport_id")

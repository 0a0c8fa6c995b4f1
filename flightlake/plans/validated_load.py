"""All-or-nothing feed load: each payload is one batch that is written whole or not at all.

Batches apply in landed order, each onto the tables left by the accepted
batches before it.  A batch is rejected when its body is bad or any record
breaks a feed rule.  Most rules are local to a record; only the new-airline
name rule depends on earlier batches (did an accepted batch already add the
code?).  Instead of replaying batches one by one, the accepted set is found
as a fixpoint: start from the batches that pass every local rule, then drop
batches whose nameless new codes no earlier accepted batch added, until the
set stops shrinking.  Dependencies only point to earlier batches, so the
fixpoint is the sequential answer; each round is one aggregation and join.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.functions.codes import fixed_width_key
from flightlake.operators.keys import KEY, bounded_broadcast, code_lookup, seed_airlines
from flightlake.operators.normalize import normalize_records
from flightlake.plans.feed_load import FeedLoad, plan_feed_load, record_rules
from flightlake.session import cut_lineage
from flightlake.sources.feed import scan_payloads


@dataclass
class ValidatedLoad:
    outcome: DataFrame        # payload_id, accepted, records, bad_records
                              # (stop_at_first: payload_id, status, records, bad_records)
    load: FeedLoad            # the feed load of the accepted (stop_at_first: loaded) payloads
    first_rejected: object    # (landed_at, payload_id) of the first rejected payload, or None


def _batch_order(prefix: str = "") -> Column:
    return F.struct(F.col(prefix + "landed_at").alias("landed_at"),
                    F.col(prefix + "payload_id").alias("payload_id"))


def plan_validated_load(payloads: DataFrame, tables: dict[str, DataFrame], now: dt.datetime,
                        stop_at_first: bool = False) -> ValidatedLoad:
    """Plans the all-or-nothing load of ``payloads`` onto ``tables``.

    With ``stop_at_first`` the load ends at the first rejected payload: the
    payloads before it load, it is rejected and every later one is left
    unattempted.  The first rejected payload is the same in both modes, since
    every payload before it is accepted either way.
    """
    airlines = seed_airlines(tables["airlines"], now)
    # One pass over the payloads gives both the flagged records and each payload's size.
    scanned = cut_lineage(record_rules(normalize_records(scan_payloads(payloads), now, keep=("good",))))
    sizes = cut_lineage(scanned.groupBy("payload_id", "landed_at", "good")
                        .agg(F.count("pos").alias("_n"))
                        .select("payload_id", "landed_at", "good",
                                F.when(F.col("good"), F.col("_n")).alias("records")))
    lookup = bounded_broadcast(code_lookup(airlines, "iata_code", "airline_id", "stored_airline_id"))
    flagged = scanned.filter(F.col("pos").isNotNull()).drop("good")
    recs = (flagged.withColumn("_k", fixed_width_key(F.col("airline_code")))
            .join(lookup, F.col("_k") == F.col(KEY), "left").drop(KEY))
    name_bad = F.col("r_name_null") | F.col("r_name_long")
    first_good = (recs.filter(F.col("local_ok") & ~name_bad)
                  .groupBy("payload_id", "_k").agg(F.min("pos").alias("_first_good")))
    recs = cut_lineage(
        recs.join(first_good, ["payload_id", "_k"], "left")
        .withColumn("needs_code", F.col("stored_airline_id").isNull() & name_bad
                    & (F.col("_first_good").isNull() | (F.col("pos") < F.col("_first_good"))))
        .select("landed_at", "payload_id", "pos", "_k", "local_ok", "needs_code"))

    local_bad = recs.groupBy("payload_id").agg(F.sum((~F.col("local_ok")).cast("int")).alias("_local_bad"))
    base = (sizes.filter("good").join(local_bad, "payload_id", "left")
            .filter(F.coalesce(F.col("_local_bad"), F.lit(0)) == 0)
            .select("payload_id", "landed_at"))
    base = cut_lineage(base)
    pairs = cut_lineage(recs.filter("needs_code").select("payload_id", "landed_at", "_k").distinct())
    # A batch that needs a code stored before it is never the first to add it; any other batch that names the
    # code has it stored afterwards.  So each round settles one step of a chain of batches, not one batch per code.
    holders = cut_lineage(recs.groupBy("payload_id", "landed_at", "_k").agg(F.max("needs_code").alias("_needs"))
                          .filter(~F.col("_needs")).drop("_needs"))

    def first_adds(accepted: DataFrame) -> DataFrame:
        return (holders.join(accepted.select("payload_id"), "payload_id", "left_semi")
                .groupBy("_k").agg(F.min(_batch_order()).alias("_added")))

    accepted, size = base, base.count()
    while True:
        adds = first_adds(accepted)
        blocked = (pairs.join(adds, "_k", "left")
                   .filter(F.col("_added").isNull() | (F.col("_added") >= _batch_order()))
                   .select("payload_id").distinct())
        nxt = cut_lineage(base.join(blocked, "payload_id", "left_anti"))
        n = nxt.count()
        accepted = nxt
        if n == size:
            break
        size = n

    adds = first_adds(accepted)
    record_bad = (recs.join(adds, "_k", "left")
                  .withColumn("_bad", ~F.col("local_ok") | (F.col("needs_code") & (
                      F.col("_added").isNull() | (F.col("_added") >= _batch_order()))))
                  .groupBy("payload_id").agg(F.sum(F.col("_bad").cast("int")).alias("_bad_records")))
    outcome = (sizes.join(accepted.select("payload_id", F.lit(True).alias("_ok")), "payload_id", "left")
               .join(record_bad, "payload_id", "left")
               .select("payload_id", "landed_at",
                       F.coalesce(F.col("_ok"), F.lit(False)).alias("accepted"),
                       F.col("records").cast("int").alias("records"),
                       F.when(F.col("good"), F.coalesce(F.col("_bad_records"), F.lit(0)))
                       .cast("int").alias("bad_records")))
    outcome = cut_lineage(outcome)
    first = (outcome.filter(~F.col("accepted")).agg(F.min(_batch_order()).alias("o")).first()["o"])
    if stop_at_first:
        outcome = _stopped_outcome(outcome, first)
        accepted = outcome.filter(F.col("status") == "loaded").select("payload_id")
    chosen = payloads.join(accepted.select("payload_id"), "payload_id", "left_semi")
    load = plan_feed_load(chosen, tables, now,
                          flagged=scanned.join(accepted.select("payload_id"), "payload_id", "left_semi"))
    return ValidatedLoad(outcome=outcome.drop("landed_at"), load=load, first_rejected=first)


def _first_struct(first) -> Column:
    lt, pid = first
    return F.struct(F.lit(lt).alias("landed_at"), F.lit(pid).alias("payload_id"))


def _stopped_outcome(outcome: DataFrame, first) -> DataFrame:
    """Per payload: loaded before the first rejected one, that one rejected, later ones
    not attempted (their record count kept, their bad records unknown)."""
    if first is None:
        status = F.lit("loaded")
    else:
        status = (F.when(_batch_order() < _first_struct(first), "loaded")
                  .when(_batch_order() == _first_struct(first), "rejected")
                  .otherwise("not_attempted"))
    return (outcome.withColumn("status", status)
            .select("payload_id", "landed_at", "status", "records",
                    F.when(F.col("status") != "not_attempted", F.col("bad_records"))
                    .cast("int").alias("bad_records")))

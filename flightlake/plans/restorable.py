"""The part of a snapshot that the database would take back with all its rules on.

A restore inserts the rows of each table by ascending key, parents before
children.  A row that breaks a rule at its turn is refused: it blocks no code,
but every row that refers to it is refused too.  Here each table is judged as
a whole, after its parents.  Only the unique codes depend on the order of the
rows, and they are settled in rounds (see ``code_holders``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.operators.keys import bounded_broadcast
from flightlake.operators.validate import AUDIT_COLUMNS, missing_parents, row_violations
from flightlake.session import cut_lineage
from flightlake.spec import OPERATIONAL, TableSpec

CODE = ["column_name", "code"]


def matching(keys: DataFrame) -> DataFrame:
    """``keys`` as the side of a join that tasks look up, so that the rows of the other side are never sorted.

    A bounded number of keys goes to all tasks, and then the other side is not shuffled either.
    """
    broadcast = bounded_broadcast(keys)
    return keys.hint("shuffle_hash") if broadcast is keys else broadcast


def repeated_rows(table: DataFrame, key: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The keys that occur again, the rows with such a key, each once, and the keys that different rows share."""
    again = cut_lineage(table.groupBy(key).count().filter(F.col(key).isNotNull() & (F.col("count") > 1)).select(key))
    copies = cut_lineage(table.join(matching(again), key, "left_semi").select(*table.columns).distinct())
    return again, copies, copies.groupBy(key).count().filter("count > 1").select(key)


def codes_of(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """row_key, column_name and code for each unique code that a row holds; fixed-width codes without padding."""
    codes = [F.struct(F.lit(column).alias("column_name"),
                      (F.rtrim(F.col(column)) if fixed else F.col(column)).alias("code"))
             for column, fixed in spec.unique]
    return (rows.select(F.col(spec.primary_key).alias("row_key"), F.explode(F.array(*codes)).alias("c"))
            .select("row_key", "c.*").filter(F.col("code").isNotNull()))


def code_holders(claims: DataFrame) -> DataFrame:
    """Who gets each code if rows claim all their codes at once, in the order of their keys.

    ``claims`` has row_key, column_name and code; the result has the claims of
    the rows that are taken.  In each round, rows that come first for all their
    codes are taken, and all others that claim one of these codes are out.
    That decides at least the first open row.  Rows that share no code need one
    round; the number of rounds is at most the length of the longest chain of
    rows, each sharing a code with the next.
    """
    settled, open_claims = [], cut_lineage(claims)
    while not open_claims.isEmpty():
        first = cut_lineage(open_claims.groupBy(*CODE).agg(F.min("row_key").alias("first_key")))
        behind = (open_claims.join(first, CODE).filter(F.col("row_key") > F.col("first_key")).select("row_key"))
        taken = cut_lineage(open_claims.join(behind, "row_key", "left_anti").select("row_key", *CODE))
        settled.append(taken)
        out = cut_lineage(open_claims.join(taken.select(*CODE), CODE, "left_semi").select("row_key").distinct())
        open_claims = cut_lineage(open_claims.join(out, "row_key", "left_anti").select("row_key", *CODE))
    return reduce(DataFrame.unionByName, settled) if settled else open_claims


def refusals(spec: TableSpec, rows: DataFrame, shared_keys: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Every rule that a row of one table breaks at its turn, as (table_name, rule, column_name, row_key).

    Rows repeated in full count once, but ``rows`` may hold all of them.
    """
    def tagged(found: DataFrame, rule: str) -> DataFrame:
        return found.withColumns({"table_name": F.lit(spec.name), "rule": F.lit(rule)}).select(*AUDIT_COLUMNS)

    key = F.col(spec.primary_key)
    no_key = rows.filter(key.isNull()).select(key)
    found = [row_violations(rows, spec),
             tagged(shared_keys.unionByName(no_key).select(key.alias("row_key"),
                                                           F.lit(spec.primary_key).alias("column_name")), "primary_key")]
    found += [tagged(part, "foreign_key") for part in missing_parents(spec, {**parents, spec.name: rows})]
    broken = cut_lineage(reduce(DataFrame.unionByName, found).distinct())
    if not spec.unique:
        return broken
    claims = codes_of(rows, spec).filter(F.col("row_key").isNotNull()).distinct()
    holders = code_holders(claims.join(broken, "row_key", "left_anti").select("row_key", *CODE))
    late = (claims.join(holders.withColumnRenamed("row_key", "holder"), CODE)
            .filter(F.col("row_key") > F.col("holder")).select("row_key", "column_name"))
    return broken.unionByName(tagged(late, "unique").distinct())


def write_restorable(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Writes the rows that a restore takes to ``<out>/tables/<name>`` and returns the refusals.

    The refusals are also kept, in ``<out>/refused/<name>``: one row per refused
    row, broken rule and column.  Different rows with the same key are all
    refused, and so are rows without a key.
    """
    taken: dict[str, DataFrame] = {}
    for spec in OPERATIONAL:  # parents come first
        rows, key = tables[spec.name], spec.primary_key
        again, copies, shared_keys = repeated_rows(rows, key)
        refusals(spec, rows, shared_keys, taken).write.parquet(f"{out}/refused/{spec.name}")
        refused = (spark.read.parquet(f"{out}/refused/{spec.name}").select(F.col("row_key").alias(key))
                   .filter(F.col(key).isNotNull()).distinct())
        # Whole rows meet keys once: those of single rows that are refused, and those of repeated rows, which follow.
        single = rows.filter(F.col(key).isNotNull()).join(matching(refused.union(again)), key, "left_anti")
        kept = copies.join(matching(refused), key, "left_anti")
        single.select(*rows.columns).unionByName(kept.select(*rows.columns)).write.parquet(f"{out}/tables/{spec.name}")
        taken[spec.name] = bounded_broadcast(spark.read.parquet(f"{out}/tables/{spec.name}"))
    return spark.read.parquet(*[f"{out}/refused/{spec.name}" for spec in OPERATIONAL])

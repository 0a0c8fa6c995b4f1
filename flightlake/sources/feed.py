"""Landed departure payloads: parse each body into one row per feed record.

A payload body is good when it is a JSON array whose every element is an
object; ``[]`` is good and yields nothing.  Each element becomes a
``map<string,string>`` so that an absent key (no map entry) and a JSON null
(a null value) stay apart; numbers keep their JSON text (``1.50`` and ``1e3``
too) and nested arrays or objects come back as JSON text.  Of a key that an
object repeats the last value counts.  Any other body, one with ``NaN``
included, is bad and is set aside whole.

Feed order is ``landed_at``, then ``payload_id``, then the place in the array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORDS_TYPE = "array<map<string,string>>"
JSON_BLANKS = " \t\r\n"
FEED_ORDER = ("landed_at", "payload_id", "pos")

#: Stands before a number that was put in quotes, so that the parser leaves its text alone.
_MARK = "\x01\x02#"
_MARK_IN_JSON = "\\u0001\\u0002#"
_BLANKS = "[ \t\r\n]*"
_NUMBER_VALUE = f'"{_BLANKS}:{_BLANKS}-?[0-9]'
#: A number that the parser may write in another form or refuse: with a fraction or exponent, -0, or very long.
_REWRITTEN_NUMBER = f"[:,\\[]{_BLANKS}(?:-0|-?[0-9]+[.eE]|-?[0-9]{{19}})"
_STRING_OR_NUMBER = (r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(?<![\w.+-])'
                     r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=[ \t\r\n]*[,\]}])')


def _quote_numbers(body: Column) -> Column:
    """The same JSON with marked strings in place of numbers.

    Marking takes several times longer than parsing, so a body stays as it is if the parser
    gives back all its numbers as they are written.
    """
    # Every string comes out with an empty pair of marks behind it, every number between the two.
    marked = F.regexp_replace(body, _STRING_OR_NUMBER, "$1\x01$2\x02")
    quoted = F.replace(F.replace(F.replace(marked, F.lit("\x01\x02"), F.lit("")),
                                 F.lit("\x01"), F.lit('"' + _MARK_IN_JSON)), F.lit("\x02"), F.lit('"'))
    # A body that holds the marks itself is no JSON; the parser rejects it.
    needed = body.rlike(_NUMBER_VALUE) & body.rlike(_REWRITTEN_NUMBER) & ~body.rlike("[\x01\x02]")
    return F.when(needed, quoted).otherwise(body)


def _plain_record(record: Column) -> Column:
    """A parsed record with the text of its numbers, and of repeated keys the last one."""
    keys = F.map_keys(record)
    last = F.map_from_entries(F.filter(F.map_entries(record), lambda e, at: ~F.array_contains(
        F.slice(keys, at + 2, F.size(keys)), e["key"])))
    single = F.when(F.size(F.array_distinct(keys)) == F.size(keys), record).otherwise(last)
    return F.transform_values(single, lambda _, value: F.when(
        value.startswith(_MARK), F.substring(value, len(_MARK) + 1, 1 << 30)).when(
        value.contains(_MARK_IN_JSON), F.regexp_replace(value, r'"\\u0001\\u0002#([^"]*)"', "$1")).otherwise(value))


def parsed_body(body: Column) -> Column:
    """The records of a body that is one JSON array, else null.

    The parser ignores text after the first complete value.  So the body is
    parsed as the first of two elements, and it counts only if the second, a
    hash of the body, is found right after it.
    """
    mark = F.xxhash64(body).cast("string")
    both = F.concat(F.lit("["), _quote_numbers(body), F.lit(',[{"body":"'), mark, F.lit('"}]]'))
    parsed = F.from_json(both, f"array<{RECORDS_TYPE}>", {
        "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # An array of one element gives the parsed value a name, so that the body is parsed once.
    return F.get(F.transform(F.array(parsed), lambda p: F.when(
        (F.size(p) == 2) & (F.get(F.get(p, F.lit(1)), F.lit(0))["body"] == mark), F.get(p, F.lit(0)))), F.lit(0))


def good_body(body: Column, parsed: Column) -> Column:
    """True for a JSON array of objects.

    Parsing gives null for truncated text, strings and arrays of non-objects,
    but keeps null elements and takes an object for an array of one, so those
    two cases are tested here.
    """
    trimmed = F.btrim(body, F.lit(JSON_BLANKS))
    return (
        body.isNotNull()
        & trimmed.startswith("[")
        & trimmed.endswith("]")
        & parsed.isNotNull()
        & ~F.exists(parsed, lambda rec: rec.isNull())
    ).alias("good")


def spread(payloads: DataFrame) -> DataFrame:
    """``payloads`` spread over the session's default parallelism when the scan yields fewer splits.

    A landing folder of a few large files (or one row group) gives only a few
    scan tasks, and parsing is the expensive step, so such a scan is dealt
    round-robin to all cores first.  A scan with enough splits is left alone
    and costs no shuffle.
    """
    cores = payloads.sparkSession.sparkContext.defaultParallelism
    if payloads.rdd.getNumPartitions() >= cores:
        return payloads
    return payloads.repartition(cores)


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows with ``records`` (the parsed array, null when bad) and ``good``.

    The body is parsed in a projection of its own; the next one reads the
    parsed value several times, so the optimizer keeps the two apart and each
    body is parsed once.
    """
    parsed = payloads.select("payload_id", "landed_at", "body",
                             parsed_body(F.col("body")).alias("_parsed"))
    good = good_body(F.col("body"), F.col("_parsed"))
    return parsed.select(
        "payload_id", "landed_at",
        F.when(good, F.col("_parsed")).alias("records"),
        F.coalesce(good, F.lit(False)).alias("good"),
    )


def scan_payloads(payloads: DataFrame, on_bad: str = "skip") -> DataFrame:
    """One row per element of every good payload, plus one row for each payload with none.

    Columns landed_at, payload_id, good, pos, record.  A bad body and an empty
    array give a single row with null pos and record, so a load can list bad
    payloads from the same scan as its records instead of parsing again.
    ``on_bad='fail'`` makes the job raise as soon as a task meets a bad body.
    The explode is the outer form: the inner form would make the optimizer
    add a size filter under it that parses the body again.
    """
    if on_bad not in ("skip", "fail"):
        raise ValueError("on_bad must be 'skip' or 'fail'")
    classified = classify_payloads(spread(payloads))
    if on_bad == "fail":
        classified = classified.withColumn(
            "records",
            F.when(F.col("good"), F.col("records")).otherwise(F.raise_error(
                F.concat(F.lit("bad feed payload "), F.col("payload_id").cast("string")))))
    return classified.select("landed_at", "payload_id", "good",
                             F.posexplode_outer("records").alias("pos", "record")).withColumn(
        "record", _plain_record(F.col("record")))


def scan_records(payloads: DataFrame, on_bad: str = "skip") -> DataFrame:
    """One row per element of every good payload: landed_at, payload_id, pos, record.

    ``'skip'`` leaves bad payloads out; ``'fail'`` raises on the first bad body.
    """
    return (scan_payloads(payloads, on_bad).filter(F.col("pos").isNotNull())
            .select("landed_at", "payload_id", "pos", "record"))

"""Document fingerprints by consistent weighted sampling, in Spark expressions alone.

A text is the bag of its words.  For every sample each word draws two gamma
variates and a uniform one from its hash; together with the word's count they
give it a value, and the least value in the text is the sample.  Two texts
agree in a sample with the probability of their generalised Jaccard
similarity: the sum of the lesser counts over the sum of the greater ones.
"""

from __future__ import annotations

from collections.abc import Callable
from math import exp

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.operators.sequence import ranked
from flightlake.session import cut_lineage

SAMPLES = 48

#: Steps into which the gamma distribution is divided, and its outermost step again: a step is 8 bits of a hash.
GAMMA_STEPS, _STEP_BITS = 256, 8

#: Hexadecimal digits of one sample in a fingerprint; unequal samples look equal once in 65,536 cases.
_DIGITS = 4


def gamma_quantiles(least: float = 0.0, most: float = 1.0, steps: int = GAMMA_STEPS) -> list[float]:
    """Quantiles of the gamma distribution with shape 2 and scale 1, one from the middle of each equal step of shares."""
    found, x = [], 0.001
    for step in range(steps):
        share = least + (step + 0.5) * (most - least) / steps
        for _ in range(100):  # Newton's method on the distribution function
            move = (1 - (1 + x) * exp(-x) - share) / (x * exp(-x))
            x = min(max(x - move, x / 2), x + 1)
            if abs(move) < 1e-12:
                break
        found.append(x)
    return found


def _drawn(bits: Column, first_bit: int, end: int, values: Column) -> Column:
    """A value chosen by 8 bits of a hash; if that is step ``end``, where values differ most, by 8 more bits.

    ``values`` has those of all steps first and then those within step ``end``.
    """
    def step(at: int) -> Column:
        return F.shiftright(bits, at).bitwiseAND(F.lit(GAMMA_STEPS - 1)).cast("int")

    return F.get(values, F.when(step(first_bit) == end, step(first_bit + _STEP_BITS) + GAMMA_STEPS).otherwise(
        step(first_bit)))


def word_counts(text: Column) -> Column:
    """An array of (``word`` hash, ``count``) for the distinct words of a text; words have no ASCII white space."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashes = F.sort_array(F.transform(words, lambda w: F.xxhash64(w)))

    def runs(sorted_hashes: Column) -> Column:
        """Where each run of equal hashes ends, counted from 1."""
        size = F.size(sorted_hashes)
        places = F.when(size > 0, F.sequence(F.lit(1), size)).otherwise(F.array().cast("array<int>"))
        return F.filter(places, lambda i: (i == size) | (F.get(sorted_hashes, i) != F.get(sorted_hashes, i - 1)))

    def counted(both: Column) -> Column:
        return F.transform(both["ends"], lambda end, i: F.struct(
            F.get(both["hashes"], end - 1).alias("word"),
            (end - F.when(i > 0, F.get(both["ends"], i - 1)).otherwise(0)).alias("count")))

    # An array of one element gives its element a name, so that it is computed once.
    both = F.transform(F.array(hashes), lambda s: F.struct(s.alias("hashes"), runs(s).alias("ends")))
    return F.get(F.transform(both, counted), F.lit(0))


def _sampler() -> Callable[[Column, Column, int], Column]:
    """A function that gives the value of one word for one sample, from its hash and the logarithm of its count."""
    last, width = GAMMA_STEPS - 1, 1 / GAMMA_STEPS
    middle = gamma_quantiles()
    # An array of numpy goes into the plan as one literal.  It is there once for each sample, so it is kept short.
    rates = F.lit(np.array(middle + gamma_quantiles(1 - width, 1)).round(5))
    heights = F.lit(np.log(middle + gamma_quantiles(0, width)).round(5))

    def value(word: Column, log_count: Column, number: int) -> Column:
        bits = F.xxhash64(word, F.lit(number))
        rate = _drawn(bits, 0, last, rates)
        shift = F.shiftrightunsigned(bits, 32) * F.lit(2.0 ** -32)
        # The count matters only through the step of the rate that it reaches.
        return _drawn(bits, 16, 0, heights) - rate * (F.floor(log_count / rate + shift) - shift + 1)

    return value


def fingerprint_texts(texts: DataFrame, text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """``texts`` with ``fingerprint``, four hexadecimal digits for each sample, in place of the column ``text``.

    The other columns are the key: rows that agree in all of them must have
    the same text, and come out as one.  A text without words, or null, has
    zeros only, and so is like other such texts and no others.  If ``texts``
    is partitioned by some of the key, nothing is shuffled.
    """
    key = [name for name in texts.columns if name != text]
    value = _sampler()
    words = texts.select(*key, F.explode_outer(word_counts(F.col(text))).alias("_term")).select(
        *key, F.col("_term.word").alias("_word"), F.ln(F.col("_term.count")).alias("_log_count"))
    least = words.groupBy(*key).agg(*[
        F.min(value(F.col("_word"), F.col("_log_count"), i)).alias(f"_{i}") for i in range(samples)])
    digits = [F.when(F.col(f"_{i}").isNull(), "0" * _DIGITS).otherwise(
        F.right(F.hex(F.xxhash64(f"_{i}").bitwiseOR(F.lit(1 << 62))), F.lit(_DIGITS))) for i in range(samples)]
    return least.select(*key, F.lower(F.concat(*digits)).alias("fingerprint"))


def likeness(left: Column, right: Column, samples: int = SAMPLES) -> Column:
    """The share of samples in which two fingerprints agree: an estimate of the texts' similarity, from 0 to 1."""
    def piece(fingerprint: Column, i: Column) -> Column:
        return F.substring(fingerprint, i * _DIGITS + 1, F.lit(_DIGITS))

    same = F.filter(F.sequence(F.lit(0), F.lit(samples - 1)), lambda i: piece(left, i) == piece(right, i))
    return F.size(same) / F.lit(float(samples))


def compare_with_edits(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """How fingerprints react to edits: every text against an edited version of it and against the next text.

    The edit replaces the last quarter of the text's characters by the first
    as many of the next document, in the order of ``doc_id``; the first comes
    after the last.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``.

    Null texts count as empty.  Rows that repeat both id and text are one
    document with one row in the result; rows that repeat an id alone follow
    each other by a hash of their text, and a null id comes first.  Other
    columns are not read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    number = F.col("doc_id").cast("long")
    read = docs.select(F.coalesce(number, F.lit(-1 << 63)).alias("id"), number.isNull().alias("unnamed"),
                       text.alias("text"), F.xxhash64(text).alias("hash"))
    key = ["id", "unnamed", "hash"]
    order = [F.col("unnamed").desc(), "id", "hash"]
    places = ranked(read.groupBy(*key).agg(F.max(F.length("text")).cast("long").alias("n_chars")), order, "place")
    count = places.count()
    after = places.select((F.col("place") - 1).alias("place"), *[F.col(name).alias(f"next_{name}") for name in key])
    after = after.withColumn("place", F.when(F.col("place") == 0, count).otherwise(F.col("place")))
    follows = cut_lineage(places.join(after, "place").drop("place").withColumn(
        "taken", F.floor(F.col("n_chars") / 4).cast("int")))

    # Both joins deal the texts out by the same key, so they are shuffled once.
    heads = read.join(follows.select(*[F.col(f"next_{name}").alias(name) for name in key],
                                     F.struct(*key, "n_chars", "taken").alias("before")), key).select(
        "before.*", F.substring(F.col("text"), F.lit(1), F.col("before.taken")).alias("head"))
    edited = F.concat(F.substring(F.col("text"), F.lit(1), (F.col("n_chars") - F.col("taken")).cast("int")), "head")
    versions = read.join(heads, key).withColumn("edited", edited).select(
        *key, "n_chars", F.unhex(F.sha2("edited", 256)).alias("edited_sha"), F.explode(F.array(
            F.struct(F.lit(False).alias("changed"), F.col("text")),
            F.struct(F.lit(True).alias("changed"), F.col("edited").alias("text")))).alias("version")).select(
        *key, "n_chars", "edited_sha", "version.*")
    printed = cut_lineage(fingerprint_texts(versions, samples=samples).withColumn(
        "fingerprint", F.unhex("fingerprint")))

    own = printed.where("not changed").drop("changed")
    changed = printed.where("changed").select(*key, F.col("fingerprint").alias("edited_fingerprint"))
    following = own.select(*[F.col(name).alias(f"next_{name}") for name in key],
                           F.col("fingerprint").alias("next_fingerprint"))
    found = own.join(changed, key).join(follows.drop("n_chars", "taken"), key).join(
        following, [f"next_{name}" for name in key])
    hexed = {name: F.lower(F.hex(name)) for name in ("fingerprint", "edited_fingerprint", "next_fingerprint")}
    return found.withColumns(hexed).select(
        F.when(~F.col("unnamed"), F.col("id")).alias("doc_id"), "n_chars",
        F.lower(F.hex("edited_sha")).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint"), samples).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint"), samples).alias("near_next"))

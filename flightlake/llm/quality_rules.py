"""Quality rules: text statistics and a decision list learned from labelled ones.

One pass over the texts counts words, symbols, repeated lines and repeated
words.  Sequential covering then grows conjunctions of thresholds that pick
out low-quality documents, prunes them on held-back rows and emits them as
ordered Spark conditions, which people can read and edit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from flightlake.llm import text as T
from flightlake.llm.labelled import labelled_documents

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
              "n_marks")

#: What the learned rules may test, each from the statistics of the document alone.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
}

#: Labelled documents that the learner sees at most; they are drawn by a hash of their id.
MAX_LABELLED = 20_000

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = np.array([chr(b).isupper() and b < 128 for b in range(256)])
_MARKS = np.isin(np.arange(256), list(b"!?"))
_LINE_END = np.arange(256) == 10


def _statistics(column: pa.Array) -> list[np.ndarray]:
    data, bounds = T.utf8_bytes(column)
    starts, ends = T.runs(data, bounds, T.WHITE_SPACE)
    words = np.searchsorted(starts, bounds)
    owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(words))

    grams, first = T.window_hashes(T.run_hashes(data, starts, ends), words, 3, short=False)
    again = first[T.repeats(T.mixed(owner[first] * np.uint64(0x9E3779B1) + grams))]
    covered = np.zeros(len(starts) + 2, bool)
    for step in range(3):
        covered[again + step] = True

    line_starts, line_ends = T.runs(data, bounds, _LINE_END)
    in_line = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[in_line], line_ends[in_line]
    lines = np.searchsorted(line_starts, bounds)
    line_owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(lines))
    same_line = T.repeats(T.mixed(line_owner * np.uint64(0x9E3779B1) + T.run_hashes(data, line_starts, line_ends)),
                          later_only=True)

    letters = ~T.WHITE_SPACE[data] & ((data & 0xC0) != 0x80)
    return [np.diff(words), T.per_text(letters, bounds), T.per_text(_SYMBOLS[data], bounds),
            T.per_text(same_line, lines), T.per_text(covered[:len(starts)], words), np.diff(lines),
            T.per_text(_CAPITALS[data], bounds), T.per_text(_MARKS[data], bounds)]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``row``, all columns of ``docs`` in one, and the counts of STATISTICS for its whole text; null has no words.

    Words are runs without ASCII white space.  ``n_repeat_words`` counts the
    words that lie in a window of three words found twice or more in the text.
    ``n_dup_lines`` counts lines with a word that equal an earlier line.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in T.text_slices(batches):
            row = pa.StructArray.from_arrays(part.columns, fields=list(part.schema))
            yield pa.RecordBatch.from_arrays(
                [row] + [pa.array(x, pa.int64()) for x in _statistics(part.column("text"))], ["row", *STATISTICS])

    schema = StructType([StructField("row", docs.schema)] + [StructField(name, LongType()) for name in STATISTICS])
    return docs.mapInArrow(count, schema)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of STATISTICS for each row."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in T.text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id")] + [pa.array(x, pa.int64()) for x in _statistics(part.column("text"))],
                ["doc_id", *STATISTICS])

    columns = ", ".join(f"{name} long" for name in STATISTICS)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, f"doc_id long, {columns}")


@dataclass(frozen=True)
class Rule:
    """Conditions (feature, above, threshold) that hold together, and the share of them that is right."""

    conditions: tuple[tuple[str, bool, float], ...]
    precision: float

    def column(self) -> Column:
        found = F.lit(True)
        for feature, above, threshold in self.conditions:
            value = F.expr(FEATURES[feature])
            found = found & (value >= threshold if above else value < threshold)
        return found

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        found = np.ones(len(rows), bool)
        for feature, above, threshold in self.conditions:
            found &= (rows[feature] >= threshold) if above else (rows[feature] < threshold)
        return found


def _cuts(values: np.ndarray) -> np.ndarray:
    """Up to 64 thresholds, each half way between two neighbouring values."""
    distinct = np.unique(values)
    middles = (distinct[1:] + distinct[:-1]) / 2
    return middles if len(middles) <= 64 else np.unique(np.quantile(middles, np.linspace(0, 1, 64)))


def _grow(rows: pd.DataFrame, bad: np.ndarray) -> tuple:
    """Add the condition with the greatest information gain until only bad rows are left."""
    conditions, held = [], np.ones(len(rows), bool)
    while (held & ~bad).any() and len(conditions) < 4:
        share = np.log2((held & bad).sum() / held.sum())
        best = (1e-9, None, None)
        for feature in FEATURES:
            values = rows[feature].to_numpy()
            for cut in _cuts(values[held]):
                for above in (True, False):
                    now = held & ((values >= cut) if above else (values < cut))
                    hits = (now & bad).sum()
                    if hits and (gain := hits * (np.log2(hits / now.sum()) - share)) > best[0]:
                        best = (gain, (feature, above, float(cut)), now)
        if best[1] is None:
            break
        conditions.append(best[1])
        held = best[2]
    return tuple(conditions)


def _pruned(rows: pd.DataFrame, bad: np.ndarray, held_back: np.ndarray) -> Rule | None:
    """The best beginning of a rule grown without the held-back rows, judged on them."""
    if (bad & ~held_back).sum() < 2 or not (grown := _grow(rows[~held_back], bad[~held_back])):
        return None
    check, truth = rows[held_back], bad[held_back]

    def judged(conditions: tuple) -> Rule:
        found = Rule(conditions, 0.0).holds(check)
        # Half a right and half a wrong row are added: a rule that no held-back row supports is as good as a guess.
        return Rule(conditions, (truth[found].sum() + 0.5) / (found.sum() + 1))

    return max((judged(grown[:n]) for n in range(len(grown), 0, -1)), key=lambda r: r.precision)


def learn_rules(rows: pd.DataFrame, bad: np.ndarray, least_precision: float = 0.9, most: int = 12) -> list[Rule]:
    """An ordered list of rules that pick out ``bad`` rows, by sequential covering.

    Two thirds of the rows grow each rule.  The other third prunes it: trailing
    conditions go as long as precision there does not fall.  Each third takes
    its turn, and the most precise rule stays.  One below ``least_precision``
    on its held-back rows ends the search, so good rows stay.
    """
    rules: list[Rule] = []
    rows, bad = rows.reset_index(drop=True), np.asarray(bad, bool)
    third = np.arange(len(rows)) % 3
    while len(rules) < most:
        found = [_pruned(rows, bad, third == turn) for turn in range(3)]
        rule = max(filter(None, found), key=lambda r: r.precision, default=None)
        if rule is None or rule.precision < least_precision:
            break
        rules.append(rule)
        left = ~rule.holds(rows)
        rows, bad, third = rows[left].reset_index(drop=True), bad[left], third[left]
    return rules


def rejected_by(rules: list[Rule]) -> Column:
    """The number of the first rule that holds, from 1, or null: one ordered conditional expression."""
    chain = None
    for number, rule in enumerate(rules, 1):
        chain = F.when(rule.column(), number) if chain is None else chain.when(rule.column(), number)
    return F.lit(None).cast("int") if chain is None else chain


def base_failed(min_words: int = 50, max_repeated_percent: int = 50) -> Column:
    """Whether a text has too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))


def rules_from_labels(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> list[Rule]:
    """Rules learned from at most ``max_labelled`` documents with a label in ``quality`` (1 good, 0 bad)."""
    chosen = labelled_documents(docs, labels, "quality", max_labelled)
    described = F.struct(F.col("row.label").alias("label"), *[F.expr(e).alias(name) for name, e in FEATURES.items()])
    # A document that is there in many rows counts once.
    rows = with_statistics(chosen).groupBy(F.col("row.doc_id").alias("doc_id")).agg(
        F.min(described).alias("least")).select("doc_id", "least.*").toPandas()
    rows = rows.sort_values("doc_id", ignore_index=True).sample(frac=1, random_state=1)
    return learn_rules(rows[list(FEATURES)], rows["label"].to_numpy() == 0) if len(rows) else []


def apply_quality_rules(docs: DataFrame, rules: list[Rule], failed: Column | None = None) -> DataFrame:
    """Statistics of every document, ``base_failed``, the learned rule that rejects it, and ``kept``.

    Without rules only the base limits decide.  Other columns are not read.
    """
    return (text_statistics(docs).withColumn("base_failed", base_failed() if failed is None else failed)
            .withColumn("rejected_by", rejected_by(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull()))


def keep_by_rules(docs: DataFrame, rules: list[Rule], failed: Column | None = None) -> DataFrame:
    """The rows of ``docs`` that neither the base limits nor a rule rejects, with all their columns."""
    failed = base_failed() if failed is None else failed
    return with_statistics(docs).where(~failed & rejected_by(rules).isNull()).select("row.*")

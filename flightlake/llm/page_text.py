"""Main text of web pages: markup first, then a suffix array of what each host repeats from page to page.

What a page marks as its article stays, and what it marks as menu, footer,
advert and so on goes.  Text outside both is judged by the host's other pages:
the words outside articles form one stream per page, suffix arrays over these
streams find runs of words that distinct pages share, and words covered by
such runs are removed.  Unique runs stay.  A few words that stand alone
between articles are one run.

Each task sorts the suffixes of the pages that it reads and hands on one row
per distinct beginning, so a host with a third of all pages is spread over all
tasks, and an advert on a million pages is one row of each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.llm import text as T
from flightlake.llm.page_blocks import FRAME, MAIN, OPEN, blocks
from flightlake.session import new_run_dir

#: Words in the shortest run that counts as repeated, a power of two.
RUN_WORDS = 8


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def streams(found: list[tuple[str, str]]) -> list[str]:
    """The text outside articles, cut where an article lies between."""
    parts: list[list[str]] = [[]]
    for place, text in found:
        if place == MAIN:
            parts.append([])
        else:
            parts[-1].append(text)
    return [" ".join(part) for part in parts if part]


def host_words(parts: list[str], hosts: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all parts, different for each host, and where each part starts, with the end last."""
    data, bounds = T.utf8_bytes(pa.array(parts, pa.large_string()))
    starts, ends = T.runs(data, bounds, T.WHITE_SPACE)
    words = np.searchsorted(starts, bounds)
    host = np.repeat(np.array(hosts, np.int64).view(np.uint64), np.diff(words))
    return T.mixed(T.run_hashes(data, starts, ends) ^ host), words


def suffix_ranks(words: np.ndarray, bounds: np.ndarray, depth: int = RUN_WORDS) -> np.ndarray:
    """The rank of each suffix by its first ``depth`` words, found by doubling; equal beginnings have equal ranks.

    A suffix ends with its part; a missing word is less than any other.
    """
    ends = np.repeat(bounds[1:], np.diff(bounds))
    ranks = np.unique(words, return_inverse=True)[1].astype(np.int64) + 1
    at, known = np.arange(len(words)), 1
    while known < depth:
        later = np.zeros(len(words), np.int64)
        inside = at + known < ends
        later[inside] = ranks[at[inside] + known]
        ranks = np.unique(ranks * (len(words) + 2) + later, return_inverse=True)[1].astype(np.int64) + 1
        known *= 2
    return ranks


def run_names(words: np.ndarray, bounds: np.ndarray, at: np.ndarray, size: int = RUN_WORDS) -> np.ndarray:
    """A name for the ``size`` words that start at each place, or those up to its part's end, the same in every task."""
    found, ends = np.zeros(len(at), np.uint64), np.repeat(bounds[1:], np.diff(bounds))[at]
    for step in range(size):
        inside = at + step < ends
        found[inside] = T.mixed(found[inside] + words[at[inside] + step] + np.uint64(step))
    return found.view(np.int64)


def _whole_runs(bounds: np.ndarray) -> np.ndarray:
    """Places with at least RUN_WORDS words left in their part, and the starts of parts that have fewer in all."""
    sizes = np.diff(bounds)
    starts, ends = np.repeat(bounds[:-1], sizes), np.repeat(bounds[1:], sizes)
    at = np.arange(len(ends))
    return np.flatnonzero((at + RUN_WORDS <= ends) | (at == starts))


def repeated_runs(pages: DataFrame) -> DataFrame:
    """``run``, the names of all runs of words outside articles that distinct pages of one host share.

    ``pages`` has ``host`` and ``html``.  Pages with the same text are one page.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_ in T.text_slices(batches, "html", 4 * T.SLICE_BYTES):
            parts, hosts, owners = [], [], []
            for host, html in zip(slice_.column("host").to_pylist(), slice_.column("html").to_pylist()):
                found = list(blocks(html))
                page = _hash("\n".join(text for _, text in found))
                for part in streams(found):
                    parts.append(part)
                    hosts.append(_hash(host))
                    owners.append(page)
            words, bounds = host_words(parts, hosts)
            whole = _whole_runs(bounds)
            ranks = suffix_ranks(words, bounds)[whole]
            order = np.argsort(ranks, kind="stable")  # the suffix array, as far as whole runs start in it
            page = np.repeat(np.array(owners, np.int64), np.diff(bounds))[whole][order]
            first = np.flatnonzero(np.diff(ranks[order], prepend=-1))
            least, most = ((f.reduceat(page, first) if len(first) else page) for f in (np.minimum, np.maximum))
            yield pa.RecordBatch.from_arrays(
                [pa.array(run_names(words, bounds, whole[order][first])), pa.array(least), pa.array(most)],
                ["run", "least", "most"])

    return (pages.select("host", "html").mapInArrow(run, "run long, least long, most long")
            .groupBy("run").agg(F.min("least").alias("least"), F.max("most").alias("most"))
            .where("least <> most").select("run"))


def undecided_runs(pages: DataFrame) -> DataFrame:
    """(``page``, ``at``, ``run``): all runs around text that markup says nothing about, on the pages that have such."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_ in T.text_slices(batches, "html"):
            for page, host, html in zip(*(slice_.column(name).to_pylist() for name in ("page", "host", "html"))):
                found = list(blocks(html))
                if all(place != OPEN for place, _ in found):
                    continue
                parts = streams(found)
                words, bounds = host_words(parts, [_hash(host)] * len(parts))
                at = _whole_runs(bounds)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), page, np.int64)), pa.array(at), pa.array(run_names(words, bounds, at))],
                    ["page", "at", "run"])

    return pages.select("page", "host", "html").mapInArrow(run, "page long, at long, run long").distinct()


def main_text(html: str, covered: Iterable[int] = ()) -> str:
    """The main blocks and what is left of undecided ones, an empty line between each two.

    ``covered`` lists where repeated runs start, counted in words outside articles.
    """
    starts, kept, at, until = set(covered), [], 0, 0
    for place, text in blocks(html):
        if place == MAIN:
            kept.append(text)
            until = at  # a run ends with its part
            continue
        # Words here are those of the streams, which hold no other white space than blanks between them.
        words = text.encode("utf-8", "replace").split()
        left = []
        for at, word in enumerate(words, at):
            if at in starts:
                until = at + RUN_WORDS
            if at >= until:
                left.append(word)
        at += bool(words)
        if place != FRAME:
            kept.append(text if len(left) == len(words) else b" ".join(left).decode())
    return "\n\n".join(filter(None, kept))


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"^(?:[^:/?#]+:)?//([^/?#]*)", 1))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row of ``pages``.

    A null or empty ``html`` gives an empty text; a null ``url`` is a host of
    its own.  Repeated rows are extracted each.  Other columns are not read.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    read = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"),
                        _host(F.col("url")).alias("host")).withColumn("page", F.xxhash64("host", "html"))
    out = new_run_dir(read.sparkSession, label="page-runs")
    undecided_runs(read).join(repeated_runs(read), "run", "left_semi").groupBy("page").agg(
        F.sort_array(F.collect_set("at")).alias("covered")).write.parquet(out)
    # Spark knows the size of a written table, and so sends it to all tasks only if it is small.
    covered = read.sparkSession.read.parquet(out)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in T.text_slices(batches, "html"):
            texts = [main_text(html, covered or ()) for html, covered in zip(
                part.column("html").to_pylist(), part.column("covered").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return read.join(covered, "page", "left").select("page_id", "url", "html", "covered").mapInArrow(
        run, "page_id long, url string, text string")

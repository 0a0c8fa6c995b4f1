"""Tables made of a read-only base plus appended batches.

A stored table is its base (a Parquet file or directory that jobs never
rewrite) and a folder of batches, ``<root>/<table>/batch=<id>``.  Appending
writes one new batch folder; writing the same batch id again replaces only
that folder, so a retried or replayed batch never adds rows twice.  Reading
the table unions the base with every batch, by column name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.session import hadoop_path, path_exists

BATCH_PREFIX = "batch="


def batch_name(batch_id: int) -> str:
    return f"{BATCH_PREFIX}{batch_id:012d}"


def _load_marks(spark: SparkSession, root: str, kind: str) -> set[int]:
    folder = f"{root.rstrip('/')}/_loads/{kind}"
    if not path_exists(spark, folder):
        return set()
    fs, path = hadoop_path(spark, folder)
    return {int(status.getPath().getName()[len(BATCH_PREFIX):]) for status in fs.listStatus(path)}


def _mark_load(spark: SparkSession, root: str, kind: str, batch_id: int) -> None:
    fs, path = hadoop_path(spark, f"{root.rstrip('/')}/_loads/{kind}/{batch_name(batch_id)}")
    fs.create(path, True).close()


def begin_load(spark: SparkSession, root: str, batch_id: int) -> None:
    """Hides batch ``batch_id`` of all tables under ``root`` until the load is finished."""
    _mark_load(spark, root, "begun", batch_id)


def finish_load(spark: SparkSession, root: str, batch_id: int) -> None:
    """Shows batch ``batch_id`` in all tables under ``root`` at once: creating one empty file is the commit."""
    _mark_load(spark, root, "finished", batch_id)


def finished_loads(spark: SparkSession, root: str) -> list[int]:
    """The batch ids of the loads that were finished under ``root``, in order."""
    return sorted(_load_marks(spark, root, "finished"))


@dataclass
class StoredTable:
    spark: SparkSession
    name: str
    root: str
    base: str | None = None

    @property
    def batches_path(self) -> str:
        return f"{self.root.rstrip('/')}/{self.name}"

    def batch_ids(self) -> list[int]:
        """The batches that readers see: written whole, and not part of an unfinished load."""
        if not path_exists(self.spark, self.batches_path):
            return []
        finished = _load_marks(self.spark, self.root, "finished")
        hidden = _load_marks(self.spark, self.root, "begun") - finished
        fs, path = hadoop_path(self.spark, self.batches_path)
        ids = []
        for status in fs.listStatus(path):
            n = status.getPath().getName()
            if not n.startswith(BATCH_PREFIX):
                continue
            batch = int(n[len(BATCH_PREFIX):])
            if batch in finished or (batch not in hidden and fs.exists(status.getPath().suffix("/_SUCCESS"))):
                ids.append(batch)
        return sorted(ids)

    def read(self, before: int | None = None, schema_from: DataFrame | None = None, since: int = 0) -> DataFrame:
        """The base plus every finished batch with an id from ``since`` on (and below ``before`` when given)."""
        parts = []
        if self.base is not None:
            parts.append(self.spark.read.parquet(self.base))
        ids = [i for i in self.batch_ids() if i >= since and (before is None or i < before)]
        if ids:
            paths = [f"{self.batches_path}/{batch_name(i)}" for i in ids]
            parts.append(self.spark.read.parquet(*paths))
        if not parts:
            if schema_from is None:
                raise ValueError(f"table {self.name} has no base and no batches")
            return schema_from.limit(0)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p.select(*out.columns))
        return out

    def batch(self, batch_id: int) -> DataFrame:
        """The rows of one batch, also while its load is not finished."""
        return self.spark.read.parquet(f"{self.batches_path}/{batch_name(batch_id)}")

    def latest(self) -> DataFrame:
        """The last finished batch alone, for a table whose every batch is a whole copy."""
        return self.batch(self.batch_ids()[-1])

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Writes ``rows`` as batch ``batch_id``, replacing an earlier attempt of the same batch."""
        columns = self.read(schema_from=rows).columns if (self.base or self.batch_ids()) else rows.columns
        rows.select(*[F.col(c) for c in columns]).write.mode("overwrite").parquet(
            f"{self.batches_path}/{batch_name(batch_id)}")

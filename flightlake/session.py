"""Session-level helpers: the batch clock, the shared checkpoint folder and run folders.

Jobs never pick a machine-local folder themselves.  Staged tables and stream
checkpoints go under the shared folder the session names in
``spark.checkpoint.dir`` (or under a lake root the caller passes).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DEFAULT_NOW = dt.datetime(2024, 3, 15, 12, 0, 0, tzinfo=dt.timezone.utc)


def as_instant(value: dt.datetime | str | None) -> dt.datetime:
    """An aware UTC datetime from a datetime or ISO text; naive input is taken as UTC."""
    if value is None:
        return DEFAULT_NOW
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "No checkpoint folder: set spark.checkpoint.dir to a folder all executors share")
        # A single-machine session (tests, notebooks) may use a fresh folder of its own.
        configured = tempfile.mkdtemp(prefix="flightlake-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def lake_root(spark: SparkSession) -> str:
    """Root for tables a job writes when the caller gives no folder of its own."""
    configured = spark.conf.get("spark.flightlake.lakeDir", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/flightlake"


def new_run_dir(spark: SparkSession, root: str | None = None, label: str = "run") -> str:
    """A fresh, uniquely named folder for one job run under ``root`` (default: the lake root)."""
    base = (root or lake_root(spark)).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a plan that reads it back."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def hadoop_path(spark: SparkSession, path: str):
    """(FileSystem, Path) for ``path`` on whatever file system its scheme names."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme and authority), for comparing locations."""
    fs, jpath = hadoop_path(spark, path)
    return str(fs.makeQualified(jpath).toString()).rstrip("/")


def _sql_literal(value, data_type) -> str:
    """``value`` as a Spark SQL literal cast to ``data_type``."""
    if value is None:
        text = "NULL"
    elif isinstance(value, bool):
        text = "TRUE" if value else "FALSE"
    elif isinstance(value, int):
        text = str(value)
    elif isinstance(value, dt.datetime):
        text = "'" + value.isoformat() + "'"
    elif isinstance(value, (dt.date, float, Decimal)):
        text = "'" + str(value) + "'"
    elif isinstance(value, str):
        text = "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    else:
        raise TypeError(f"no literal form for {type(value).__name__}")
    return f"CAST({text} AS {data_type.simpleString()})"


def literal_rows(spark: SparkSession, rows: list[tuple], schema: StructType | str) -> DataFrame:
    """A small DataFrame of literal rows, built as a JVM-side plan.

    ``createDataFrame`` on Python rows scans a Python RDD, so every job that
    reads it starts Python workers; literals inlined into the plan do not.
    The rows go over as one SQL expression, so building the frame is a single
    call.  Meant for a handful of rows (seeds, outcome labels, partition
    offsets).
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    fields = schema.fields
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    structs = ", ".join(
        "named_struct(" + ", ".join(f"'{f.name}', {_sql_literal(v, f.dataType)}"
                                    for f, v in zip(fields, row)) + ")"
        for row in rows)
    return spark.range(1).selectExpr(f"inline(array({structs}))")

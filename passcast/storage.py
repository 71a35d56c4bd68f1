"""Versioned tables with publish-last semantics.

A Parquet overwrite is not atomic: a reader can see a half-written table and
a failed job can leave one behind.  Every table here is written to a fresh
``version=...`` folder; only after the write completes is the version
recorded in the table's append-only ``_published`` log.  Readers take the
latest published version, so they see either the old table or the new one.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PUBLISHED = "_published"
_LOG = "path string, published_at timestamp, inputs string"
_turns: dict[str, threading.Lock] = {}


def new_version_id() -> str:
    """Time-ordered, unique version name."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def append(records: DataFrame, log_root: str, fmt: str = "json") -> None:
    """Add a few ``records`` to a log as one file.

    Threads that add to the same log take turns: when an append ends, Spark
    clears the folder's unfinished files, those of other appends too.
    """
    with _turns.setdefault(log_root, threading.Lock()):
        records.coalesce(1).write.mode("append").format(fmt).save(log_root)


def write_version(df: DataFrame, table_root: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None, **options) -> str:
    """Write ``df`` as a new unpublished version of ``table_root``; return its path."""
    path = f"{table_root}/version={new_version_id()}"
    writer = df.write.mode("errorifexists").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def publish(spark: SparkSession, table_root: str, version_path: str, inputs: str | None = None) -> None:
    """Record ``version_path`` as the current version of ``table_root``; ``inputs`` says what it was made from."""
    record = spark.createDataFrame([(version_path, dt.datetime.now(dt.timezone.utc), inputs)], _LOG)
    append(record, f"{table_root}/{_PUBLISHED}")


def published_versions(spark: SparkSession, table_root: str) -> DataFrame:
    """The log of a table's published versions."""
    return spark.read.schema(_LOG).json(f"{table_root}/{_PUBLISHED}")


def current_version(spark: SparkSession, table_root: str, inputs: str | None = None) -> str | None:
    """Path of the latest published version, or None when nothing is published.

    With ``inputs``, also None when the latest version was made from something else.
    """
    try:
        row = published_versions(spark, table_root).agg(
            F.max_by(F.struct("path", "inputs"), F.struct("published_at", "path")).alias("latest")).first()["latest"]
    except Exception as exc:  # a table never published has no log folder
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return row["path"] if row and inputs in (None, row["inputs"]) else None


def write_and_publish(spark: SparkSession, df: DataFrame, table_root: str,
                      fmt: str = "parquet", inputs: str | None = None, **options) -> str:
    path = write_version(df, table_root, fmt=fmt, **options)
    publish(spark, table_root, path, inputs)
    return path


def read_current(spark: SparkSession, table_root: str, fmt: str = "parquet",
                 schema=None, **options) -> DataFrame:
    path = current_version(spark, table_root)
    if path is None:
        raise FileNotFoundError(f"no published version under {table_root}")
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


# Tables in buckets: a version is a list of folders, one for each bucket, so a new
# version writes only the buckets that changed and names the old folders of the others.

_BUCKETS = "bucket int, path string"


def bucket_of(key, buckets: int):
    """The bucket, from 0, in which a key's rows lie."""
    return F.pmod(F.hash(key), F.lit(buckets)).cast("int")


def bucket_paths(spark: SparkSession, table_root: str) -> dict[int, str]:
    """The folder of each bucket that holds rows; empty for a table never published."""
    path = current_version(spark, table_root)
    return {} if path is None else {r.bucket: r.path for r in spark.read.schema(_BUCKETS).json(path).collect()}


def read_buckets(spark: SparkSession, table_root: str, schema, buckets: set[int] | None = None) -> DataFrame:
    """The current rows of a table in buckets, or of some of its buckets only."""
    paths = [p for b, p in bucket_paths(spark, table_root).items() if buckets is None or b in buckets]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def replace_buckets(spark: SparkSession, rows: DataFrame, table_root: str, buckets: set[int]) -> str:
    """Publish ``rows``, which have a column ``bucket``, as the whole content of ``buckets``.

    Other buckets keep their folders.  Readers see all old buckets or all new ones.
    """
    written = write_version(rows.repartition("bucket"), f"{table_root}/rows", partition_by=["bucket"])
    held = spark.read.schema("bucket int").parquet(written).distinct().collect()
    paths = {b: p for b, p in bucket_paths(spark, table_root).items() if b not in buckets}
    paths |= {r.bucket: f"{written}/bucket={r.bucket}" for r in held}
    return write_and_publish(spark, spark.createDataFrame(list(paths.items()), _BUCKETS).coalesce(1), table_root, fmt="json")

"""Reading the stored tables of one input folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passcast import __version__


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def files_digest(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files' names, sizes and modification times.

    No file is opened, so it costs a listing however much the files hold.
    """
    return "{}-{}".format(*spark.read.format("binaryFile").load(paths).agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first())


def inputs_digest(spark: SparkSession, base_dir: str, names) -> str:
    """What tells whether stored results still fit the tables: a digest of their files, and the library's version."""
    return f"{__version__}-{files_digest(spark, [table_path(base_dir, n) for n in names])}"


def read_tables(spark: SparkSession, base_dir: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, base_dir, n) for n in names}

"""Writers: Parquet tables, partition-replacing loads, CSV reports and delivery files.

Every writer takes its destination as an argument and returns the written data
read back, so a caller sees exactly what landed in storage.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "\ufeff"
# Spark's CSV writer trims values unless told otherwise; delivered text keeps its spaces.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Timestamps keep their microseconds in text files.
TIME_TEXT = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
# Read back with a NUL null marker: an empty field is NULL and a quoted "" stays an empty string.
READ_EXACT = {**KEEP_SPACES, **TIME_TEXT, "nullValue": "\u0000"}


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", compression: str | None = None) -> DataFrame:
    """Store a result as a Parquet table (the next job reads it instead of recomputing).

    By default the path must not exist yet, so nothing already stored is replaced.
    """
    df.write.mode(mode).parquet(path, compression=compression)
    return df.sparkSession.read.parquet(path)


def write_run(df: DataFrame, folder: str) -> DataFrame:
    """Store a daily model's result in a folder of its own under `folder`; earlier runs stay. Returns this run."""
    return write_table(df, f"{folder}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}")


def latest_run(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete result that `write_run` stored under `folder`."""
    return spark.read.parquet(max(run for run in list_files(spark, folder) if path_exists(spark, f"{run}/_SUCCESS")))


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str], cluster: bool = False) -> DataFrame:
    """Idempotent load: the partitions present in `df` are replaced, all others kept.

    `cluster` shuffles rows by the partition columns first, so each partition is
    written as one file; use it only for outputs whose partitions are small.
    """
    out = df.repartition(*partition_cols) if cluster else df
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, bom: bool = False, single_file: bool = False,
              mode: str = "errorifexists", order_by: list | None = None, compression: str = "none") -> None:
    """CSV with a header; `bom` starts each file with a UTF-8 byte-order mark; rows in `order_by` order
    (within the one file, or across the part files by range). Archives are best written with gzip as `compression`."""
    out = df
    if single_file:
        out = out.repartition(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    elif order_by:
        out = out.orderBy(*order_by)
    if bom:
        first = out.columns[0]
        out = out.withColumnRenamed(first, BOM + first)
    out.write.mode(mode).option("header", True).option("escape", '"').option("compression", compression).options(**KEEP_SPACES, **TIME_TEXT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, bom: bool = False, **options) -> DataFrame:
    reader = spark.read.option("header", True).option("escape", '"').options(**READ_EXACT)
    for key, value in options.items():
        reader = reader.option(key, value)
    df = reader.schema(schema).csv(path)
    return df


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, hpath, _ = hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().toString() for s in fs.listStatus(hpath)]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def write_single_psv_gzip(df: DataFrame, folder: str, file_name: str,
                          timestamp_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS") -> str:
    """One gzip pipe-separated file with a header, named `file_name` inside `folder`.

    The data is written by one task (a single file cannot be split) into a
    staging folder of this run, then renamed. Fails unless exactly one data
    file results. That task also computes `df` if no shuffle precedes it, so give
    a stored table: it is read as it is stored, which is far less than its rows
    take in a shuffle.
    """
    spark = df.sparkSession
    staging = f"{folder}/_staging-{uuid.uuid4().hex[:8]}"
    (
        df.coalesce(1)
        .write.mode("errorifexists")
        .option("sep", "|")
        .option("header", True)
        .option("compression", "gzip")
        .option("timestampNTZFormat", timestamp_format)
        .options(**KEEP_SPACES)
        .csv(staging)
    )
    parts = [p for p in list_files(spark, staging) if p.rsplit("/", 1)[-1].startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected exactly one data file, found {len(parts)}")
    fs, _, jvm = hadoop_fs(spark, folder)
    target = f"{folder}/{file_name}"
    if path_exists(spark, target):
        # an earlier delivery of the same day stays; this one gets a folder of its own
        again = f"{folder}/again-{uuid.uuid4().hex[:8]}"
        fs.mkdirs(jvm.org.apache.hadoop.fs.Path(again))
        target = f"{again}/{file_name}"
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(parts[0]), jvm.org.apache.hadoop.fs.Path(target)):
        raise RuntimeError(f"could not move the data file to {target}")
    return target


def as_text_columns(df: DataFrame) -> DataFrame:
    """Every column as a string; NULL becomes ''. Timestamps print as 'yyyy-MM-dd HH:mm:ss[.ffffff]'."""
    return df.select([F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in df.columns])


def write_text_table(df: DataFrame, path: str, mode: str) -> DataFrame:
    """A warehouse table that takes text only: overwrite for a backfill or sample, append for a daily load."""
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unknown write mode {mode!r}")
    as_text_columns(df).write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)

"""File-layout scans: the newest hour-partitioned snapshot folder and the partner crosswalk file."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adsentry.sources.sinks import READ_EXACT, hadoop_fs

SNAPSHOT_LEVELS = ("year", "month", "day", "hour")

CROSSWALK_COLUMNS = ["luid", "partner_id", "match_tier"]


def _children(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    fs, hpath, _ = hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [(s.getPath().getName(), bool(s.isDirectory())) for s in fs.listStatus(hpath)]


def latest_partition_path(spark: SparkSession, base: str, levels: tuple[str, ...] = SNAPSHOT_LEVELS) -> str:
    """Descends `level=value` folders taking the numerically greatest value at each level
    (so month=10 follows month=9) and stops at the first level that is absent."""
    path = base.rstrip("/")
    for level in levels:
        pattern = re.compile(rf"^{level}=(\d+)$")
        values = [(int(m.group(1)), name) for name, is_dir in _children(spark, path)
                  if is_dir and (m := pattern.match(name))]
        if not values:
            break
        path = f"{path}/{max(values)[1]}"
    return path


def latest_partition_scan(spark: SparkSession, base: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads only the newest snapshot folder; no older snapshot is listed or scanned."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(latest_partition_path(spark, base))


def read_crosswalk_file(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """The partner's crosswalk: exactly one gzip, pipe-separated file with a header, in `folder`.

    Columns go by their names in the header, in any order; one that is missing is an error, others are left out.
    A gzip file cannot be split, so it is read by one task; the rows are then
    spread over `partitions` (default: the shuffle width) for the joins that follow.
    """
    files = [name for name, is_dir in _children(spark, folder) if not is_dir and name.endswith(".gz")]
    if len(files) != 1:
        raise RuntimeError(f"expected exactly one .gz crosswalk file in {folder}, found {len(files)}")
    df = (
        spark.read.option("sep", "|")
        .option("header", True)
        .options(**READ_EXACT)
        .csv(f"{folder.rstrip('/')}/{files[0]}")
        .select(*CROSSWALK_COLUMNS)
    )
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, F.col("luid"))

"""Incremental daily delivery of an export to a folder.

A destination holds the rows of each load, partitioned by local delivery day, and a
small manifest of completed loads; a day's rows are those of the latest load that covered it. A run on day D probes the manifest, loads
every day from the day after the latest delivered one (or from the request's
start day on a first run or a repull) through D - 1 under an id of its own, archives the delivery as CSV named by its date range (with a unique suffix, so
no earlier archive is replaced), and only
then records the load in the manifest. A run that dies before the manifest
write is simply redone by the next run, and its rows are never read, so no day
is duplicated or lost.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adsentry.sources.sinks import path_exists, write_csv

DAY_COLUMN = "delivery_day"
LOAD_COLUMN = "_load"
SAMPLE_ROWS = 20


@dataclass(frozen=True)
class LoadResult:
    run_day: dt.date
    first_day: dt.date | None
    last_day: dt.date | None
    first_run: bool


def delivered_through(spark: SparkSession, destination: str) -> dt.date | None:
    """The last local day recorded as delivered, or None when nothing was delivered."""
    manifest = f"{destination}/_manifest"
    if not path_exists(spark, manifest):
        return None
    return spark.read.parquet(manifest).agg(F.max("last_day")).first()[0]


def run_daily_load(
    spark: SparkSession,
    destination: str,
    rows_for_days: Callable[[dt.date, dt.date], DataFrame],
    day_of_row: Callable[[DataFrame], DataFrame],
    start_day: dt.date,
    run_day: dt.date,
    repull: bool = False,
    sample_order: str = "auction_id",
) -> LoadResult:
    """One scheduled run of a daily export on local day `run_day`."""
    last = delivered_through(spark, destination)
    first_run = last is None
    first_day = start_day if (first_run or repull) else last + dt.timedelta(days=1)
    last_day = run_day - dt.timedelta(days=1)
    if first_day > last_day:
        return LoadResult(run_day, None, None, first_run)
    rows = day_of_row(rows_for_days(first_day, last_day))
    load = uuid.uuid4().hex
    rows.write.partitionBy(DAY_COLUMN).parquet(f"{destination}/data/{LOAD_COLUMN}={load}")
    archived = spark.read.schema(rows.schema).parquet(f"{destination}/data/{LOAD_COLUMN}={load}")
    archive = f"{destination}/_archive/{first_day:%Y%m%d}_{last_day:%Y%m%d}-{uuid.uuid4().hex[:8]}"
    write_csv(archived.drop(DAY_COLUMN), archive, compression="gzip")
    if first_run and not path_exists(spark, f"{destination}/_sample"):
        # The first run delivered everything from the start day, so its sample comes from the written rows;
        # a retried first run keeps the sample it already wrote.
        sample = archived.drop(DAY_COLUMN).orderBy(sample_order).limit(SAMPLE_ROWS)
        write_csv(sample, f"{destination}/_sample", single_file=True, order_by=[sample_order])
    manifest = spark.createDataFrame(
        [(run_day, first_day, last_day, repull, load, time.time_ns())],
        "run_day date, first_day date, last_day date, repull boolean, load string, loaded_ns long",
    )
    manifest.write.mode("append").parquet(f"{destination}/_manifest")
    return LoadResult(run_day, first_day, last_day, first_run)


def delivered_rows(spark: SparkSession, destination: str, like: DataFrame) -> DataFrame:
    """What the destination holds: for each day, the rows of the latest load that covered it.

    A day that the latest load left empty is empty, whatever earlier loads had for it. `like`
    gives the columns.
    """
    if delivered_through(spark, destination) is None:
        return like.limit(0)
    owners = spark.read.parquet(f"{destination}/_manifest").select(
        F.explode(F.sequence("first_day", "last_day")).alias(DAY_COLUMN), "load", "loaded_ns",
    ).groupBy(DAY_COLUMN).agg(F.max_by("load", "loaded_ns").alias(LOAD_COLUMN))
    schema = T.StructType([*like.schema.fields, T.StructField(DAY_COLUMN, T.DateType()),
                           T.StructField(LOAD_COLUMN, T.StringType())])
    rows = spark.read.schema(schema).parquet(f"{destination}/data")
    return rows.join(owners, [DAY_COLUMN, LOAD_COLUMN], "left_semi").select(*like.columns)

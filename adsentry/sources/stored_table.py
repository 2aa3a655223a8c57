"""A warehouse table on shared storage whose days, or whole content, can be replaced without deleting files.

Every load is written to a folder of its own. A manifest then records it, together with what it
replaces: nothing, a range of days, or the table. A row is part of the table if no later load replaced
its day or the table. So a replaced day is empty if its new load has nothing for it, a load that died is never read, and
earlier contents can still be looked at. One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsentry.sources.sinks import path_exists

LOAD_COLUMN = "_load"
MANIFEST = "load string, loaded_ns long, replaces string, first_day date, last_day date, is_sample boolean"


class StoredTable:
    """The table under `path`; `day_column` names the date column that `replace_days` goes by."""

    def __init__(self, spark: SparkSession, path: str, day_column: str | None = None):
        self.spark, self.path, self.day_column = spark, path, day_column
        self._latest: tuple[int, bool] | None = None

    def _manifest(self) -> DataFrame:
        return self.spark.read.schema(MANIFEST).parquet(f"{self.path}/_manifest")

    def exists(self) -> bool:
        return path_exists(self.spark, f"{self.path}/_manifest")

    def latest(self) -> tuple[int, bool]:
        """When the latest load was recorded, in nanoseconds, and whether it is a sample; read once, then kept up to date."""
        if self._latest is None:
            self._latest = (0, False)
            if self.exists():
                self._latest = tuple(self._manifest().agg(F.max("loaded_ns"), F.max_by("is_sample", "loaded_ns")).first())
        return self._latest

    def _store(self, df: DataFrame, replaces: str, days: tuple = (None, None), is_sample: bool = False) -> str:
        load = uuid.uuid4().hex
        df.write.parquet(f"{self.path}/{LOAD_COLUMN}={load}")
        now = max(time.time_ns(), self.latest()[0] + 1)
        values = (load, now, replaces, *days, is_sample)
        names = [field.split() for field in MANIFEST.split(", ")]
        self.spark.range(0, 1, 1, 1).select(*[F.lit(v).cast(kind).alias(n) for v, (n, kind) in zip(values, names)]).write.mode(
            "append").parquet(f"{self.path}/_manifest")
        self._latest = (now, is_sample)
        return load

    def append(self, df: DataFrame) -> str:
        """Add rows; the table is created if there is none. Returns the load's id, as the other writers do."""
        return self._store(df, "nothing")

    def replace(self, df: DataFrame, is_sample: bool = False) -> str:
        """Make `df` the table's whole content."""
        return self._store(df, "table", is_sample=is_sample)

    def replace_days(self, df: DataFrame, first_day: dt.date, last_day: dt.date) -> str:
        """Replace all rows of first_day..last_day by `df`, which should hold rows of these days only."""
        return self._store(df, "days", (first_day, last_day))

    def deliver(self, df: DataFrame, is_sample: bool = False, overwrite: bool = False) -> str:
        """Append a delivery. A sample or a request to overwrite replaces the content, and so does whatever follows a sample."""
        return self.replace(df, is_sample) if is_sample or overwrite or self.latest()[1] else self.append(df)

    def load_rows(self, load: str) -> DataFrame:
        """What one load brought, also if it was replaced since."""
        return self.spark.read.parquet(f"{self.path}/{LOAD_COLUMN}={load}")

    def rows(self) -> DataFrame:
        """The table's content, with the columns of its latest load."""
        manifest = self._manifest()
        newest, since = manifest.agg(
            F.max_by("load", "loaded_ns"), F.max(F.when(F.col("replaces") == "table", F.col("loaded_ns")))).first()
        schema = self.load_rows(newest).schema
        loads = manifest.filter(F.col("loaded_ns") >= (since or 0)).select(F.col("load").alias(LOAD_COLUMN), "loaded_ns")
        found = self.spark.read.schema(schema.fromJson(schema.jsonValue()).add(LOAD_COLUMN, "string")).parquet(self.path).join(
            loads, LOAD_COLUMN)
        if self.day_column:
            cleared = manifest.filter(F.col("replaces") == "days").select(
                F.explode(F.sequence("first_day", "last_day")).alias("_day"), "loaded_ns",
            ).groupBy("_day").agg(F.max("loaded_ns").alias("_cleared_ns"))
            found = found.join(cleared, found[self.day_column] == cleared["_day"], "left").filter(
                F.col("_cleared_ns").isNull() | (F.col("loaded_ns") >= F.col("_cleared_ns")))
        return found.select(*schema.names)

"""Build small DataFrames with a table's declared schema from partial rows (absent fields are NULL)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adsentry.sources.tables import SCHEMAS


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = SCHEMAS[table]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)

"""Relational sources: a table or query read over JDBC in parallel ranges of a numeric column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
    fetch_size: int = 10_000,
    **options: str,
) -> DataFrame:
    """Reads `table` (a name or a parenthesized query with an alias) from a JDBC source.

    With a partition column and bounds, Spark issues `num_partitions` range
    queries in parallel; filters and column selections on the result are
    pushed into those queries. Credentials and driver class go in `options`.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partition column needs lower and upper bounds")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()

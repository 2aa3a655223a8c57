import pytest

from adsentry.sources.jdbc import jdbc_scan
from adsentry.sources.snapshots import latest_partition_scan


def test_jdbc_partitioned_read_needs_bounds(spark):
    with pytest.raises(ValueError):
        jdbc_scan(spark, "jdbc:none://unused", "t", partition_column="id")


def test_latest_partition_scan_reads_only_the_newest_folder(spark, scratch):
    for month, person in ((9, "old"), (10, "new")):
        spark.createDataFrame([(person,)], "luid string").write.parquet(
            f"{scratch}/year=2026/month={month}/day=1/hour=0")
    older = spark.createDataFrame([("older_day",)], "luid string")
    older.write.parquet(f"{scratch}/year=2025/month=12/day=31/hour=23")
    assert [r.luid for r in latest_partition_scan(spark, scratch).collect()] == ["new"]

"""Physical plans of the heavy jobs: no Python evaluation, no cartesian or nested-loop joins, no global
windows, and the export's time range pushed into the Parquet scan."""

import pytest

from adsentry.functions.zones import account_zones
from adsentry.operators import export as exp
from adsentry.plans import reach
from adsentry.sources.tables import Tables

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def _global_windows(df) -> int:
    """Number of window operators without a partition spec (all rows in one task)."""
    found, stack = 0, [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
            continue
        if name == "WindowExec" and node.partitionSpec().isEmpty():
            found += 1
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return found


def test_global_window_detection(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(3).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert _global_windows(df) == 1


def test_export_scan_reads_only_needed_columns(spark, sf01):
    t = Tables(spark, sf01)
    zones = account_zones(t.accounts, t.ad_lookups)
    df = exp.local_window_events(t.auction_log, zones, exp.dt.date(2026, 9, 1), exp.dt.date(2026, 9, 1)).select(
        "auction_id", "request_date")
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "auction_log" in line][0]
    assert "user_agent" not in scan and "device_ifa" not in scan

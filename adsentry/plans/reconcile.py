"""Daily reconciliation of the auction log against the reporting system."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsentry.operators import reconcile as rc
from adsentry.session import run_dir
from adsentry.sources.stored_table import StoredTable
from adsentry.sources.tables import Tables, daily_log_scan

LOG_COLUMNS = ["log_date", "shard", "advertiser_id", "cost", "has_won", "has_click", "has_conv", "has_ltconv"]


def _audit(t: Tables) -> DataFrame:
    return rc.reconciliation_audit(t.auction_log.select(*LOG_COLUMNS), t.reporting_stats)


def reconciliation_audit(spark: SparkSession, data_dir: str, output: str | None = None,
                         days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Audit rows per log day, shard and account, written to an audit table that replaces each audited day.

    `days` limits the audit to a range of log days. All days of the range are replaced, also those without
    rows left; without a range the whole table is. Returns the table.
    """
    table = StoredTable(spark, output or f"{run_dir(spark, 'reconciliation_audit')}/table", "log_date")
    t = Tables(spark, data_dir)
    if days is None:
        table.replace(_audit(t))
    else:
        table.replace_days(_audit(t).filter(F.col("log_date").between(*days)), *days)
    return table.rows()


def discrepancy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's reconciliation at a glance."""
    return rc.discrepancy_summary(_audit(Tables(spark, data_dir)))


def late_row_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arriving log rows by load day and request day."""
    return rc.late_row_profile(Tables(spark, data_dir).auction_log)


def reconciliation_account_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: how often its reporting totals drift from the log across the audited days."""
    return rc.account_trend(_audit(Tables(spark, data_dir)))


def late_data_restatement(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Recounts every request day after late rows arrived, and shows what gap to the reporting system remains.

    A stored table holds the totals of each day as they were loaded; all its days are then replaced by
    their restated totals, so that days which held only late rows end up empty.
    """
    table = StoredTable(spark, output or f"{run_dir(spark, 'late_data_restatement')}/table", "day")
    log = Tables(spark, data_dir).auction_log
    first, last, first_loaded, last_loaded = log.agg(
        F.min("request_time"), F.max("request_time"), F.min("log_date"), F.max("log_date")).first()
    if first is None:  # no log rows: both tables are empty
        first = last = dt.datetime(1970, 1, 1)
        first_loaded = last_loaded = first.date()
    first_day, last_day = min(first.date(), first_loaded), max(last.date(), last_loaded)
    loaded = table.replace_days(rc.daily_totals(log, F.col("log_date")), first_day, last_day)
    requests = daily_log_scan(spark, data_dir, dt.datetime.combine(first_day, dt.time()),
                              dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time()))
    table.replace_days(rc.daily_totals(rc.one_copy_per_auction(requests), F.col("request_day")), first_day, last_day)
    return rc.restatement(table.load_rows(loaded), table.rows(), Tables(spark, data_dir).reporting_stats)


def discrepancy_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days on which an account's log and reporting totals differ, with a severity."""
    return rc.discrepancy_incidents(_audit(Tables(spark, data_dir)))

"""Table health checks. Each check is one aggregate over its table that yields result rows
(check_name, table_name, status, failed_rows, detail); the checks of a report are unioned, so a
whole report is one Spark plan and nothing is collected on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adsentry.functions.exprs import is_blank, nan_to_null, py_list_repr

CHECK_COLUMNS = ["check_name", "table_name", "status", "failed_rows", "detail"]


def _status(failed: Column) -> Column:
    return F.when(failed == 0, F.lit("pass")).otherwise(F.lit("fail"))


def _result(check: str | Column, table: str, status: Column, failed: Column, detail: Column) -> Column:
    check = F.lit(check) if isinstance(check, str) else check
    return F.struct(
        check.alias("check_name"), F.lit(table).alias("table_name"), status.alias("status"),
        failed.cast("bigint").alias("failed_rows"), detail.alias("detail"),
    )


def _rows(agg: DataFrame, results: list[Column]) -> DataFrame:
    return agg.select(F.explode(F.array(*results)).alias("r")).select("r.*")


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def check_required_fields(df: DataFrame, table_name: str, fields: list[str]) -> DataFrame:
    """One row per field: an absent column fails every row; a present one counts NULL (and NaN) values."""
    present = [f for f in fields if f in df.columns]
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_missing(df, f)).alias(f"_m{i}") for i, f in enumerate(present)],
    )
    results = []
    for f in fields:
        if f in present:
            n = F.col(f"_m{present.index(f)}")
            results.append(_result("required_field_not_null", table_name, _status(n), n,
                                   F.format_string(f"{f} has %d missing value(s).", n)))
        else:
            results.append(_result("required_field_exists", table_name, F.lit("fail"), F.col("_rows"),
                                   F.lit(f"{f} is missing.")))
    return _rows(agg, results)


def check_duplicate_key(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Rows whose key occurs more than once, every such row counting (NULL keys equal each other)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    agg = counts.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("dup"))
    n = F.col("dup")
    return _rows(agg, [_result("duplicate_primary_key", table_name, _status(n), n,
                               F.format_string(f"{key} has %d duplicated row(s).", n))])


def check_freshness(df: DataFrame, table_name: str, column: str, max_age_days: int, as_of: dt.date) -> DataFrame:
    """Passes when the newest value is at most max_age_days calendar days before as_of."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), F.max(column).alias("_newest"))
    age = F.datediff(F.lit(as_of), F.to_date("_newest"))
    ok = F.col("_newest").isNotNull() & (age <= max_age_days)
    detail = F.when(F.col("_newest").isNull(), F.lit("Newest record is unknown.")).otherwise(
        F.format_string("Newest record is %d day(s) old.", age)
    )
    return _rows(agg, [_result("freshness", table_name, F.when(ok, "pass").otherwise("fail"),
                               F.when(ok, F.lit(0)).otherwise(F.col("_rows")), detail)])


def check_valid_values(df: DataFrame, table_name: str, column: str, valid: list[str]) -> DataFrame:
    """Rows outside the allowed set, NULL included; lists the distinct non-NULL offenders."""
    inside = F.coalesce(F.col(column).isin(*valid), F.lit(False))
    agg = df.agg(
        F.count_if(~inside).alias("_bad"),
        F.collect_set(F.when(~inside, F.col(column))).alias("_offenders"),
    )
    n = F.col("_bad")
    detail = F.concat(F.lit(f"{column} has invalid values: "), py_list_repr("_offenders"))
    return _rows(agg, [_result("valid_values", table_name, _status(n), n, detail)])


def check_missing_values(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Per column: NULL, empty or white-space-only values and their share of all rows."""
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull() | F.col(c).cast("string").rlike(r"^\s*$")).alias(f"_m{i}")
          for i, c in enumerate(columns)],
    )
    results = []
    for i, c in enumerate(columns):
        n = F.col(f"_m{i}")
        pct = F.when(F.col("_rows") > 0, F.lit(100.0) * n / F.col("_rows")).otherwise(F.lit(0.0))
        results.append(_result("missing_values", table_name, _status(n), n,
                               F.format_string(f"{c} has %d missing or blank value(s) (%.1f%%).", n, pct)))
    return _rows(agg, results)


def check_referential_integrity(child: DataFrame, parent: DataFrame, table_name: str, child_col: str,
                                parent_col: str) -> DataFrame:
    """Child rows whose key is NULL or has no parent row."""
    keys = parent.select(F.col(parent_col).alias("_parent_key")).filter(F.col("_parent_key").isNotNull()).distinct()
    orphans = child.join(keys, child[child_col] == keys["_parent_key"], "left_anti")
    agg = orphans.agg(F.count(F.lit(1)).alias("_orphans"))
    n = F.col("_orphans")
    return _rows(agg, [_result("referential_integrity", table_name, _status(n), n,
                               F.format_string(f"{child_col} has %d orphan row(s).", n))])


def revenue_joined(opportunities: DataFrame, revenue: DataFrame) -> DataFrame:
    """Deals left-joined to the finance amounts (repeated ids multiply), NULL or NaN amounts as 0."""
    r = revenue.select(F.col("opportunity_id").alias("_r_opp"), "amount_source")
    joined = opportunities.join(r, opportunities["opportunity_id"] == r["_r_opp"], "left")
    return joined.select(
        "opportunity_id", "account_id", "stage_name",
        F.coalesce(nan_to_null("amount"), F.lit(0.0)).alias("amount_reporting"),
        F.coalesce(nan_to_null("amount_source"), F.lit(0.0)).alias("amount_source"),
    ).withColumn("revenue_difference", F.col("amount_reporting") - F.col("amount_source"))


def revenue_mismatches(opportunities: DataFrame, revenue: DataFrame, tolerance: float = 1.0) -> DataFrame:
    return revenue_joined(opportunities, revenue).filter(F.abs("revenue_difference") > tolerance)


def check_revenue_reconciliation(opportunities: DataFrame, revenue: DataFrame, tolerance: float = 1.0,
                                 table_name: str = "crm_opportunities") -> DataFrame:
    agg = revenue_mismatches(opportunities, revenue, tolerance).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    return _rows(agg, [_result("revenue_reconciliation", table_name, _status(n), n,
                               F.format_string("%d revenue mismatches found.", n))])


def daily_row_counts(df: DataFrame, date_col: Column) -> DataFrame:
    """(snapshot_date, row_count) history: one snapshot per date."""
    return df.groupBy(date_col.alias("snapshot_date")).agg(F.count(F.lit(1)).alias("row_count"))


def check_row_count_drop(history: DataFrame, table_name: str, threshold: float = 0.20) -> DataFrame:
    """Compares the two latest snapshots; fails when the count fell by more than threshold."""
    newest = history.agg(F.max("snapshot_date").alias("_newest"))
    marked = history.join(newest, history["snapshot_date"] == newest["_newest"], "left").withColumn(
        "_is_newest", F.col("_newest").isNotNull())
    both = marked.agg(
        F.max(F.when(F.col("_is_newest"), F.struct("snapshot_date", "row_count"))).alias("_cur"),
        F.max_by(F.col("row_count"), F.when(~F.col("_is_newest"), F.col("snapshot_date"))).alias("_prev"),
    )
    cur, previous = F.col("_cur.row_count"), F.col("_prev")
    drop = F.when(previous.isNull() | (previous == 0), F.lit(0.0)).otherwise((previous - cur) / previous)
    failed = previous.isNotNull() & (drop > threshold)
    detail = F.format_string("Row count changed by %.1f%%", F.lit(100.0) * drop)
    return _rows(both, [_result("row_count_drop", table_name, F.when(failed, "fail").otherwise("pass"),
                                F.when(failed, cur).otherwise(F.lit(0)), detail)])


def health_score(results: DataFrame) -> DataFrame:
    """Passed and failed check counts and round(100 * passed / total, 1), 0 without checks."""
    agg = results.agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(F.col("status") == "fail").alias("failed_checks"),
    )
    passed = F.col("total_checks") - F.col("failed_checks")
    score = F.when(F.col("total_checks") > 0, F.bround(F.lit(100.0) * passed / F.col("total_checks"), 1)).otherwise(
        F.lit(0.0)
    )
    return agg.select("total_checks", passed.alias("passed_checks"), "failed_checks", score.alias("health_score"))


def union_checks(checks: list[DataFrame]) -> DataFrame:
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, missing values, distinct values, and whether it could be required or a key.

    A value is missing if it is NULL, NaN or blank text. A column can be a key if rows that share a value are
    copies of each other, that is if it has as many values as the table has distinct rows. Values and rows are
    told apart by 128 bits of hash, counted per column before they are shuffled; one pass serves all columns.
    """
    fields = df.schema.fields
    nested = (T.ArrayType, T.StructType, T.MapType)
    # a hash passes over NULLs within nested values, their text doesn't
    values = [F.to_json(f.name, {"ignoreNullFields": "false"}) if isinstance(f.dataType, nested) else F.col(f.name) for f in fields]
    missing = [is_blank(f.name) if isinstance(f.dataType, T.StringType) else _missing(df, f.name) for f in fields]

    def cell(i: int, gone: Column, *hashed: Column) -> Column:
        return F.struct(F.lit(i).alias("i"), gone.alias("missing"), F.when(~gone, F.xxhash64(*hashed)).alias("h1"),
                        F.when(~gone, F.xxhash64(F.lit(1), *hashed)).alias("h2"))

    row = [x for v in values for x in (v.isNull(), v)]
    cells = [cell(-1, F.lit(False), *row), *[cell(i, m, v) for i, (m, v) in enumerate(zip(missing, values))]]
    counts = df.select(F.explode(F.array(*cells)).alias("x")).select("x.*").groupBy("i", "missing", "h1", "h2").count()
    columns = counts.groupBy("i").agg(
        F.sum("count").alias("rows"), F.sum(F.when(F.col("missing"), F.col("count")).otherwise(0)).alias("gone"),
        F.count_if(~F.col("missing")).alias("distinct"))
    # one row even for an empty table, so that each column gets its line
    found = columns.agg(F.map_from_entries(F.collect_list(F.struct("i", F.struct("rows", "gone", "distinct")))).alias("m"))
    of = lambda i, c: F.coalesce(F.try_element_at("m", i)[c], F.lit(0).cast("long"))
    lines = found.withColumn("f", F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(f.name).alias("name")) for i, f in enumerate(fields)])))
    i, required = F.col("f.i"), (of(F.lit(-1), "rows") > 0) & (of(F.col("f.i"), "gone") == 0)
    return lines.select(
        F.lit(table_name).alias("table_name"), F.col("f.name").alias("column_name"), of(F.lit(-1), "rows").alias("row_count"),
        of(i, "gone").alias("missing_rows"), of(i, "distinct").alias("distinct_values"), required.alias("can_be_required"),
        (required & (of(i, "distinct") == of(F.lit(-1), "distinct"))).alias("can_be_key"))

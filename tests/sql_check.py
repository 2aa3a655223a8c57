"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb
import importlib

from adsentry.sources.tables import SCHEMAS, table_path

SQL_DIR = Path(__file__).resolve().parent.parent / "adsentry" / "plans"


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.is_dir():
            path = path / "*.parquet"
        elif not path.exists():
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def compare(spark_df, data_dir: str, sql: str, ignore: tuple[str, ...] = (), digits: int = 6) -> None:
    cols, rows = duckdb_rows(data_dir, sql)
    keep = [c for c in cols if c not in ignore]
    assert [c for c in spark_df.columns if c not in ignore] == keep, (spark_df.columns, keep)
    srows = spark_df.select(*keep).collect()
    idx = [cols.index(c) for c in keep]
    want = Counter(tuple(_norm(r[i], digits) for i in idx) for r in rows)
    got = Counter(tuple(_norm(v, digits) for v in r) for r in srows)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra;"
        f" e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}"
    )


def sql_cases() -> list[tuple[str, str, str]]:
    """(query name, plan module, SQL module) for every SQL constant named after a job."""
    cases = []
    for sql_file in sorted(SQL_DIR.glob("*_sql.py")):
        area = sql_file.stem[: -len("_sql")]
        plan = importlib.import_module(f"adsentry.plans.{area}")
        sql_mod = importlib.import_module(f"adsentry.plans.{sql_file.stem}")
        for name in dir(sql_mod):
            if name.isupper() and callable(getattr(plan, name.lower(), None)):
                cases.append((name.lower(), f"adsentry.plans.{area}", f"adsentry.plans.{sql_file.stem}"))
    return cases

"""DuckDB SQL stating the results of the health monitor's checks, used to test them."""

from adsentry.sources.tables import SCHEMAS


def _required(table: str, fields: list[str], present: list[str], floats: tuple[str, ...] = ()) -> str:
    parts = []
    for f in fields:
        if f in present:
            cond = f"{f} is null or isnan({f})" if f in floats else f"{f} is null"
            parts.append(
                f"select 'required_field_not_null' as check_name, '{table}' as table_name,"
                f" case when n = 0 then 'pass' else 'fail' end as status, n as failed_rows,"
                f" '{f} has ' || n || ' missing value(s).' as detail"
                f" from (select cast(count(*) filter (where {cond}) as bigint) as n from {table})"
            )
        else:
            parts.append(
                f"select 'required_field_exists', '{table}', 'fail', cast(count(*) as bigint), '{f} is missing.'"
                f" from {table}"
            )
    return "\nunion all\n".join(parts)


EVENT_COLUMNS = ["event_id", "anonymous_user_id", "event_type", "event_at", "campaign_id"]

CHECK_REQUIRED_FIELDS = _required(
    "marketing_events", ["event_id", "anonymous_user_id", "event_type", "event_at", "campaign_id", "session_id"],
    EVENT_COLUMNS,
)


def _duplicate(table: str, key: str) -> str:
    return (
        f"select 'duplicate_primary_key' as check_name, '{table}' as table_name,"
        f" case when n = 0 then 'pass' else 'fail' end as status, n as failed_rows,"
        f" '{key} has ' || n || ' duplicated row(s).' as detail"
        f" from (select cast(coalesce(sum(c) filter (where c > 1), 0) as bigint) as n"
        f" from (select count(*) as c from {table} group by {key}))"
    )


CHECK_DUPLICATE_KEY = _duplicate("auction_log", "auction_id")


def _fresh(table: str, column: str) -> str:
    return (
        f"select 'freshness' as check_name, '{table}' as table_name,"
        f" case when newest is not null and age <= 2 then 'pass' else 'fail' end as status,"
        f" case when newest is not null and age <= 2 then 0 else rows end as failed_rows,"
        f" case when newest is null then 'Newest record is unknown.'"
        f" else 'Newest record is ' || age || ' day(s) old.' end as detail"
        f" from (select cast(count(*) as bigint) as rows, max({column}) as newest,"
        f" date '2026-10-01' - cast(max({column}) as date) as age from {table})"
    )


CHECK_FRESHNESS = "\nunion all\n".join([
    _fresh("accounts", "updated_at"), _fresh("crm_opportunities", "updated_at"), _fresh("marketing_events", "loaded_at"),
])


def _valid(table: str, column: str, values: list[str]) -> str:
    allowed = ", ".join(f"'{v}'" for v in values)
    return (
        f"select 'valid_values' as check_name, '{table}' as table_name,"
        f" case when n = 0 then 'pass' else 'fail' end as status, n as failed_rows,"
        f" '{column} has invalid values: [' || coalesce(bad, '') || ']' as detail"
        f" from (select cast(count(*) filter (where {column} is null or {column} not in ({allowed})) as bigint) as n,"
        f" string_agg(distinct '''' || {column} || '''', ', ' order by '''' || {column} || '''')"
        f" filter (where {column} not in ({allowed})) as bad from {table})"
    )


STAGES = ["Prospecting", "Discovery", "Evaluation", "Negotiation", "Closed Won", "Closed Lost"]

CHECK_VALID_VALUES = "\nunion all\n".join([
    _valid("crm_opportunities", "stage_name", STAGES),
    _valid("marketing_events", "event_type", ["impression", "click", "conversion", "viewable", "engagement"]),
])

CHECK_MISSING_VALUES = "\nunion all\n".join(
    f"select 'missing_values' as check_name, 'marketing_events' as table_name,"
    f" case when n = 0 then 'pass' else 'fail' end as status, n as failed_rows,"
    f" '{c} has ' || n || ' missing or blank value(s) (' || printf('%.1f', 100.0 * n / rows) || '%).' as detail"
    f" from (select cast(count(*) filter (where {c} is null or regexp_matches({c}, '^\\s*$')) as bigint) as n,"
    f" count(*) as rows from marketing_events)"
    for c in ["anonymous_user_id", "campaign_id", "country", "region", "city"]
)


def _orphans(child: str, parent: str, column: str) -> str:
    return (
        f"select 'referential_integrity' as check_name, '{child}' as table_name,"
        f" case when n = 0 then 'pass' else 'fail' end as status, n as failed_rows,"
        f" '{column} has ' || n || ' orphan row(s).' as detail"
        f" from (select cast(count(*) as bigint) as n from {child} c"
        f" where c.{column} is null or c.{column} not in (select {column} from {parent} where {column} is not null))"
    )


CHECK_REFERENTIAL_INTEGRITY = "\nunion all\n".join([
    _orphans("crm_touchpoints", "crm_opportunities", "opportunity_id"),
    _orphans("auction_log", "ad_campaigns", "campaign_id"),
])


def _drop(table: str, date_expr: str) -> str:
    return (
        f"select 'row_count_drop' as check_name, '{table}' as table_name,"
        f" case when prev is not null and d > 0.20 then 'fail' else 'pass' end as status,"
        f" case when prev is not null and d > 0.20 then cur else 0 end as failed_rows,"
        f" 'Row count changed by ' || printf('%.1f', 100 * d) || '%' as detail"
        f" from (select cur, prev, case when prev is null or prev = 0 then 0.0 else (prev - cur) / prev end as d"
        f" from (select max(n) filter (where r = 1) as cur, max(n) filter (where r = 2) as prev"
        f" from (select n, row_number() over (order by day desc) as r"
        f" from (select {date_expr} as day, count(*) as n from {table} group by 1))))"
    )


CHECK_ROW_COUNT_DROP = "\nunion all\n".join([
    _drop("auction_log", "log_date"), _drop("marketing_events", "cast(loaded_at as date)"),
])

JOINED_REVENUE = """
select o.opportunity_id, o.account_id, o.stage_name,
    case when o.amount is null or isnan(o.amount) then 0.0 else o.amount end as amount_reporting,
    case when r.amount_source is null or isnan(r.amount_source) then 0.0 else r.amount_source end as amount_source
from crm_opportunities o left join revenue_source r on r.opportunity_id = o.opportunity_id"""

REVENUE_MISMATCHES = f"""
select *, amount_reporting - amount_source as revenue_difference from ({JOINED_REVENUE})
where abs(amount_reporting - amount_source) > 1
"""

CHECK_REVENUE_RECONCILIATION = f"""
select 'revenue_reconciliation' as check_name, 'crm_opportunities' as table_name,
    case when n = 0 then 'pass' else 'fail' end as status, n as failed_rows, n || ' revenue mismatches found.' as detail
from (select cast(count(*) as bigint) as n from ({REVENUE_MISMATCHES}))
"""

HEALTH_REPORT = "\nunion all\n".join([
    _required("accounts", ["account_id", "account_name", "segment", "updated_at"],
              ["account_id", "account_name", "segment", "updated_at"]),
    _required("crm_opportunities", ["opportunity_id", "account_id", "stage_name", "amount", "updated_at"],
              ["opportunity_id", "account_id", "stage_name", "amount", "updated_at"], floats=("amount",)),
    _duplicate("accounts", "account_id"),
    _duplicate("crm_opportunities", "opportunity_id"),
    _fresh("accounts", "updated_at"),
    _fresh("crm_opportunities", "updated_at"),
    _valid("crm_opportunities", "stage_name", STAGES),
    CHECK_REVENUE_RECONCILIATION,
    _drop("auction_log", "log_date"),
])

HEALTH_SCORE = f"""
select count(*) as total_checks, count(*) - count(*) filter (where status = 'fail') as passed_checks,
    count(*) filter (where status = 'fail') as failed_checks,
    case when count(*) = 0 then 0.0
        else round_even(100.0 * (count(*) - count(*) filter (where status = 'fail')) / count(*), 1) end as health_score
from ({HEALTH_REPORT})
"""


def _profile(table: str, column: str, kind: str) -> str:
    missing = {"string": f"{column} is null or regexp_full_match({column}, '\\s*')",
               "double": f"{column} is null or isnan({column})"}.get(kind, f"{column} is null")
    return f"""
select '{table}' as table_name, '{column}' as column_name, count(*) as row_count, count(*) filter (where {missing}) as missing_rows,
    count(distinct {column}) filter (where not ({missing})) as distinct_values,
    count(*) > 0 and count(*) filter (where {missing}) = 0 as can_be_required,
    count(*) > 0 and count(*) filter (where {missing}) = 0
        and count(distinct {column}) = (select count(*) from (select distinct * from {table})) as can_be_key
from {table}"""


TABLE_PROFILE = " union all ".join(
    _profile(table, field.name, field.dataType.simpleString()) for table, schema in SCHEMAS.items() for field in schema)

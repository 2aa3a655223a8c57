"""DuckDB SQL stating the results of the reconciliation jobs, used to test them."""

MEASURES = [("cost", "cost", "cost"), ("imps", "has_won", "imp"), ("clicks", "has_click", "click"),
            ("conv", "has_conv", "conv"), ("ltconv", "has_ltconv", "ltc")]

VARIANCES = ",\n".join(
    f"round_even(stats_{m} - log_{m}, 4) as {m}_diff, "
    f"case when log_{m} <> 0 then round_even(round_even(stats_{m} - log_{m}, 4) / log_{m} * 100, 4) end as {m}_pct"
    for m, _, _ in MEASURES
)
FLAG = " or ".join(f"coalesce(abs({m}_pct) > 0.5, false) or coalesce(log_{m} = 0 and {m}_diff <> 0, false)"
                   for m, _, _ in MEASURES)

AUDIT_CTE = f"""
log_totals as (
    select log_date, shard, advertiser_id, sum(cost) / 1e6 as log_cost,
        cast(sum(has_won) as bigint) as log_imps, cast(sum(has_click) as bigint) as log_clicks,
        cast(sum(has_conv) as bigint) as log_conv, cast(sum(has_ltconv) as bigint) as log_ltconv
    from auction_log group by all
),
stats_raw as (
    select user_id, cast(cached_hour as date) as stats_date, sum(cost) / 1e6 as stats_cost,
        cast(sum(imp) as bigint) as stats_imps, cast(sum(click) as bigint) as stats_clicks,
        cast(sum(conv) as bigint) as c, cast(sum(ltc) as bigint) as l, coalesce(sum(skan_conv), 0) as skans
    from reporting_stats group by all
),
stats as (
    select user_id, stats_date, stats_cost, stats_imps, stats_clicks,
        cast(case when skans > 0 then greatest(0, c - skans) else c end as bigint) as stats_conv,
        cast(case when skans > 0 then greatest(0, l - skans) else l end as bigint) as stats_ltconv
    from stats_raw
),
joined as (
    select l.*, s.stats_cost, s.stats_imps, s.stats_clicks, s.stats_conv, s.stats_ltconv,
        s.user_id is null as stats_missing
    from log_totals l left join stats s on s.user_id = l.advertiser_id and s.stats_date = l.log_date
),
audit as (
    select *, not stats_missing and ({FLAG}) as flagged from (select *, {VARIANCES} from joined)
)"""

AUDIT_COLUMNS = """log_date, shard, advertiser_id, log_cost, log_imps, log_clicks, log_conv, log_ltconv, stats_cost,
    stats_imps, stats_clicks, stats_conv, stats_ltconv, stats_missing, cost_diff, cost_pct, imps_diff, imps_pct,
    clicks_diff, clicks_pct, conv_diff, conv_pct, ltconv_diff, ltconv_pct, flagged"""

RECONCILIATION_AUDIT = f"""
with {AUDIT_CTE}
select {AUDIT_COLUMNS} from audit
"""

DISCREPANCY_SUMMARY = f"""
with {AUDIT_CTE}
select log_date, count(*) as audited_rows, count(*) filter (where flagged) as flagged_rows,
    count(*) filter (where flagged) > 0 as any_flagged, count(*) filter (where stats_missing) as stats_missing_rows,
    {", ".join(f"max(abs({m}_pct)) as max_abs_{m}_pct" for m, _, _ in MEASURES)},
    {", ".join(f"max(abs({m}_diff)) as max_abs_{m}_diff" for m, _, _ in MEASURES)}
from audit group by log_date
"""

LATE_ROW_PROFILE = """
select log_date, cast(request_time as date) as request_date, cast(log_date - cast(request_time as date) as integer)
    as lag_days, count(*) as row_count, cast(sum(has_won) as bigint) as impressions, sum(cost) / 1e6 as cost
from auction_log group by 1, 2, 3
"""

RECONCILIATION_ACCOUNT_TREND = f"""
with {AUDIT_CTE}
select advertiser_id, count(distinct log_date) as days_audited,
    count(distinct case when flagged then log_date end) as days_flagged,
    count(distinct case when stats_missing then log_date end) as days_without_stats,
    min(log_date) as first_day, max(log_date) as last_day,
    {", ".join(f"max(abs({m}_pct)) as max_abs_{m}_pct" for m, _, _ in MEASURES)}
from audit group by advertiser_id
"""

LATE_DATA_RESTATEMENT = """
with loaded as (
    select log_date as day, advertiser_id, sum(has_won) as imps, sum(cost) as micros from auction_log group by 1, 2
),
auctions as (
    select distinct auction_id, cast(request_time as date) as day, advertiser_id, has_won, cost from auction_log
),
restated as (select day, advertiser_id, sum(has_won) as imps, sum(cost) as micros from auctions group by 1, 2),
stats as (
    select cast(cached_hour as date) as day, user_id as advertiser_id, sum(imp) as imps, sum(cost) as micros
    from reporting_stats group by 1, 2
)
select r.day, r.advertiser_id, cast(coalesce(l.imps, 0) as bigint) as loaded_imps, coalesce(l.micros, 0) / 1e6 as loaded_cost,
    cast(r.imps as bigint) as restated_imps, r.micros / 1e6 as restated_cost, cast(s.imps as bigint) as stats_imps,
    s.micros / 1e6 as stats_cost, cast(s.imps - r.imps as bigint) as imps_gap, (s.micros - r.micros) / 1e6 as cost_gap
from restated r left join loaded l using (day, advertiser_id) left join stats s using (day, advertiser_id)
"""

DISCREPANCY_INCIDENTS = f"""
with {AUDIT_CTE},
variances as (
    unpivot (select advertiser_id, log_date, {", ".join(f"coalesce(abs({m}_pct), -1) as {m}" for m, _, _ in MEASURES)}
             from audit where flagged)
    on {", ".join(m for m, _, _ in MEASURES)} into name metric value pct
),
days as (select distinct advertiser_id, log_date from audit where flagged),
starts as (
    select *, lag(log_date) over (partition by advertiser_id order by log_date) is distinct from log_date - 1 as opens from days
),
runs as (
    select *, count(*) filter (where opens) over (partition by advertiser_id order by log_date) as run from starts
),
worst as (
    select advertiser_id, run, pct, metric, row_number() over (partition by advertiser_id, run
        order by pct desc, list_position(['cost', 'imps', 'clicks', 'conv', 'ltconv'], metric)) as place
    from runs join variances using (advertiser_id, log_date)
)
select advertiser_id, min(log_date) as first_date, max(log_date) as last_date, count(*) as flagged_days,
    case when any_value(pct) >= 0 then any_value(pct) end as max_abs_pct,
    case when any_value(pct) >= 0 then any_value(metric) end as worst_metric,
    case when count(*) >= 3 and any_value(pct) >= 5 then 'P1' when count(*) >= 3 or any_value(pct) >= 5 then 'P2'
        else 'P3' end as severity
from runs join (select * from worst where place = 1) using (advertiser_id, run) group by advertiser_id, run
"""

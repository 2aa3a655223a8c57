"""DuckDB SQL stating the results of the reach and frequency jobs, used to test them."""

from adsentry.plans.reach import REPORT_WINDOWS

BUCKETS = ", ".join(f"cast(count(*) filter (where imps >= {k}) as bigint) as freq_{k}_plus" for k in range(1, 51))

ZONES_CTE = """
labels as (select account_id, max(timezone) as zone_label from accounts group by account_id),
zone_names as (select code, max(name) as zone_name from ad_lookups where lookup_type = 'zone' group by code),
zones as (
    select l.account_id, coalesce(z.zone_name, 'UTC') as zone_id
    from labels l left join zone_names z on z.code = l.zone_label
)"""

WON_LOCAL_CTE = f"""
{ZONES_CTE},
won_local as (
    select w.*, cast(timezone(coalesce(z.zone_id, 'UTC'), timezone('UTC', w.request_time)) as date) as local_date
    from auction_log w left join zones z on z.account_id = w.advertiser_id
    where w.has_won > 0
)"""

NAMES_CTE = """
names as (select line_item_id as cg_id, max(line_item_name) as cg_name from ad_campaigns group by line_item_id)"""

REACH_FREQUENCY = f"""
with {NAMES_CTE}
select line_item_id as cg_id, n.cg_name, count(distinct uniq_imp_id) as reach, cast(sum(has_won) as bigint) as impressions,
    count(*) / nullif(count(distinct uniq_imp_id), 0) as frequency
from auction_log l left join names n on n.cg_id = l.line_item_id
where has_won > 0
group by line_item_id, n.cg_name
"""

USER_FREQUENCY = """
select line_item_id as cg_id, uniq_imp_id, cast(sum(has_won) as bigint) as imps
from auction_log where has_won > 0 and uniq_imp_id is not null group by all
"""

FREQUENCY_HISTOGRAM = f"""
with uf as ({USER_FREQUENCY})
select cg_id, imps, count(*) as users from uf group by all
"""


def _cumulative(source: str) -> str:
    return f"""
with {NAMES_CTE}, uf as ({source})
select uf.cg_id, n.cg_name, count(*) as reach, sum(imps) / count(*) as avg_imp_per_user,
    cast(sum(imps) as bigint) as impressions, {BUCKETS}
from uf left join names n on n.cg_id = uf.cg_id
group by uf.cg_id, n.cg_name
"""


FREQUENCY_CUMULATIVE = _cumulative(USER_FREQUENCY)

FREQUENCY_TRAILING = f"""
with {WON_LOCAL_CTE}, {NAMES_CTE},
bounds as (select max(local_date) as end_day from won_local),
uf as (
    select line_item_id as cg_id, uniq_imp_id, cast(sum(has_won) as bigint) as imps
    from won_local, bounds
    where uniq_imp_id is not null and local_date >= end_day - 7 and local_date < end_day
    group by all
)
select uf.cg_id, n.cg_name, count(*) as reach, sum(imps) / count(*) as avg_imp_per_user,
    cast(sum(imps) as bigint) as impressions, {BUCKETS}
from uf left join names n on n.cg_id = uf.cg_id
group by uf.cg_id, n.cg_name
"""

WINDOWS_VALUES = ", ".join(
    f"({i}, '{label}', date '{first}', date '{last}')" for i, (label, first, last) in enumerate(REPORT_WINDOWS)
)

REPORT_CTE = f"""
{WON_LOCAL_CTE}, {NAMES_CTE},
windows(idx, label, first_day, last_day) as (values {WINDOWS_VALUES}),
uf as (
    select w.idx, w.label, line_item_id as cg_id, uniq_imp_id, cast(sum(has_won) as bigint) as imps
    from won_local join windows w on local_date between w.first_day and w.last_day
    where uniq_imp_id is not null
    group by all
),
report as (
    select uf.cg_id, n.cg_name, uf.label as "window", uf.idx, count(*) as reach, sum(imps) / count(*) as avg_imp_per_user,
        cast(sum(imps) as bigint) as impressions, {BUCKETS}
    from uf left join names n on n.cg_id = uf.cg_id
    group by uf.cg_id, n.cg_name, uf.label, uf.idx
)"""

REPORT_COLUMNS = "cg_id, cg_name, \"window\", reach, avg_imp_per_user, impressions, " + ", ".join(
    f"freq_{k}_plus" for k in range(1, 51)
)

REACH_FREQUENCY_REPORT = f"""
with {REPORT_CTE}
select {REPORT_COLUMNS} from report
"""

FREQUENCY_PREVIEW = f"""
with {REPORT_CTE}
select cg_id, cg_name, "window", reach, avg_imp_per_user, impressions, freq_1_plus, freq_5_plus, freq_10_plus,
    freq_20_plus
from report order by idx, avg_imp_per_user desc, cg_id limit 20
"""

DELIVERY_SPAN = f"""
with {WON_LOCAL_CTE}
select line_item_id as cg_id, cast(sum(has_won) as bigint) as impressions, min(local_date) as first_delivery_date,
    max(local_date) as last_delivery_date
from won_local group by all
"""

DAILY_CUMULATIVE_REACH = f"""
with {WON_LOCAL_CTE},
days as (select distinct line_item_id, local_date from won_local)
select d.line_item_id, d.local_date,
    (select count(distinct w.uniq_imp_id) from won_local w
        where w.line_item_id = d.line_item_id and w.local_date <= d.local_date) as cumulative_reach,
    (select count(*) from (
        select uniq_imp_id, min(local_date) as first_day from won_local w
        where w.line_item_id = d.line_item_id and uniq_imp_id is not null group by uniq_imp_id
    ) f where f.first_day = d.local_date) as new_users,
    (select count(*) from won_local w
        where w.line_item_id = d.line_item_id and w.local_date <= d.local_date) as cumulative_impressions
from days d
"""

EXPOSURE_RESPONSE = """
with won as (
    select distinct auction_id, line_item_id, uniq_imp_id, request_time, has_click, has_conv, cost
    from auction_log where has_won > 0 and uniq_imp_id is not null
),
numbered as (
    select *, row_number() over (partition by line_item_id, uniq_imp_id order by request_time, auction_id) as exposure from won
)
select line_item_id, exposure, count(*) as impressions, count(*) filter (where has_click = 1) as clicks,
    count(*) filter (where has_conv = 1) as conversions, sum(cost) / 1e6 as cost,
    count(*) filter (where has_click = 1) / count(*) as click_rate,
    count(*) filter (where has_conv = 1) / count(*) as conversion_rate
from numbered group by line_item_id, exposure
"""

LINE_ITEM_OVERLAP = """
with seen as (
    select distinct advertiser_id, line_item_id, uniq_imp_id from auction_log where has_won > 0 and uniq_imp_id is not null
),
reached as (select advertiser_id, line_item_id, count(*) as users from seen group by all),
shared as (
    select a.advertiser_id, a.line_item_id as line_item_a, b.line_item_id as line_item_b, count(*) as shared_users
    from seen a join seen b on a.advertiser_id = b.advertiser_id and a.uniq_imp_id = b.uniq_imp_id and a.line_item_id < b.line_item_id
    group by all
)
select s.advertiser_id, line_item_a, line_item_b, a.users as users_a, b.users as users_b, shared_users,
    shared_users / least(a.users, b.users) as overlap_share
from shared s join reached a on a.advertiser_id = s.advertiser_id and a.line_item_id = line_item_a
    join reached b on b.advertiser_id = s.advertiser_id and b.line_item_id = line_item_b
"""

"""DuckDB SQL stating the results of the privacy, enrichment and export jobs, used to test them."""

from adsentry.operators.privacy import ALLOWED_COUNTRIES, CONVERSION_FLAGS
from adsentry.plans.reach_sql import ZONES_CTE

COUNTRIES = ", ".join(f"'{c}'" for c in ALLOWED_COUNTRIES)
RESTRICTED = f"(country is null or country not in ({COUNTRIES}) or coalesce(network_id = 211, false)" \
             " or coalesce(device_dnt = 1, false))"
CONVERTED = "(" + " or ".join(f"coalesce({c} = 1, false)" for c in CONVERSION_FLAGS) + ")"

MASKED_COLUMNS = """auction_id, request_time, log_date, shard, advertiser_id, sub_advertiser_id, line_item_id,
    campaign_id, nativead_id, uniq_imp_id, request_duid_sha256, most_associated_duid_sha256, matched_cseg_and_rt, dma,
    conv_tracker_id, deal_id, network_id, supply_inventory_type, device_type, cost, has_won, has_click, has_conv,
    has_ltconv, has_secondary_conversion, has_s_ltconv, line_item_has_secondary_conversion_deduped,
    advertiser_has_secondary_conversion_deduped, country, region,
    case when country = 'us' then left(zipcode, 5) when country = 'ca' then left(zipcode, 3) else zipcode end as zipcode,
    case when {converted} then ip_address_sha256 when {restricted} then null else ip_address end as ip_address,
    ip_address_sha256, device_dnt""".format(converted=CONVERTED, restricted=RESTRICTED)

GEO = f"""case when {RESTRICTED} or (country = 'us' and coalesce(region, '') in ('ct', 'va', '')) then null else {{c}} end"""

PRIVACY_MASKED_LOG = f"""
select {MASKED_COLUMNS}, {GEO.format(c='device_geo_lat')} as device_geo_lat,
    {GEO.format(c='device_geo_long')} as device_geo_long,
    case when {RESTRICTED} then null else user_agent end as user_agent, stats_click_time
from auction_log
"""

PRIVACY_RESTRICTION_SUMMARY = f"""
select advertiser_id, cast(request_time as date) as request_date, count(*) as row_count,
    count(*) filter (where {RESTRICTED}) as restricted_rows, count(*) filter (where {CONVERTED}) as conversion_rows,
    (count(*) filter (where {RESTRICTED})) / count(*) as restricted_share
from auction_log group by all
"""

LOCAL_CTE = f"""
{ZONES_CTE},
masked as (
    select {MASKED_COLUMNS}, case when {RESTRICTED} then null else user_agent end as user_agent, stats_click_time,
        coalesce(z.zone_id, 'UTC') as zone_id
    from auction_log l left join zones z on z.account_id = l.advertiser_id
),
local_rows as (
    select * exclude (request_time, zone_id),
        timezone(zone_id, timezone('UTC', request_time)) as local_time
    from masked
    where request_time >= timezone('UTC', timezone(zone_id, timestamp '2026-08-24 00:00:00'))
      and request_time < timezone('UTC', timezone(zone_id, timestamp '2026-10-01 00:00:00'))
),
local_events as (
    select auction_id, local_time as request_time, log_date, shard, advertiser_id, sub_advertiser_id, line_item_id,
        campaign_id, nativead_id, uniq_imp_id, request_duid_sha256, most_associated_duid_sha256, matched_cseg_and_rt,
        dma, conv_tracker_id, deal_id, network_id, supply_inventory_type, device_type, cost, has_won, has_click,
        has_conv, has_ltconv, has_secondary_conversion, has_s_ltconv, line_item_has_secondary_conversion_deduped,
        advertiser_has_secondary_conversion_deduped, country, region, zipcode, ip_address, ip_address_sha256,
        device_dnt, user_agent, stats_click_time,
        date_trunc('day', local_time) as request_date, date_trunc('hour', local_time) as request_hour
    from local_rows
)"""

LOCAL_WINDOW_EVENTS = f"""
with {LOCAL_CTE}
select * from local_events
"""

DAILY_EXPORT_LOAD = LOCAL_WINDOW_EVENTS

EXPORT_COLUMN_SHAPING = f"""
with {LOCAL_CTE}
select request_date as day, campaign_id, nativead_id, request_time, coalesce(cost, 0) / 1e6 as spend,
    coalesce(has_won, 0) as impressions, coalesce(has_click, 0) as has_click
from local_events
"""

HIERARCHY_CTE = """
adv as (select account_id, max(account_name) as advertiser_name from accounts group by account_id),
sub as (select sub_advertiser_id, max(sub_advertiser_name) as sub_advertiser_name from ad_campaigns group by all),
li as (select line_item_id, max(line_item_name) as line_item_name from ad_campaigns group by all),
camp as (select campaign_id, max(campaign_name) as campaign_name from ad_campaigns group by all),
creative as (
    select code, parent_id, max(name) as creative_name from ad_lookups where lookup_type = 'creative' group by all
)"""

LOG_WITH_HIERARCHY = f"""
with {HIERARCHY_CTE}
select l.auction_id, l.request_time, l.advertiser_id, l.sub_advertiser_id, l.line_item_id, l.campaign_id, l.nativead_id,
    adv.advertiser_name, sub.sub_advertiser_name, li.line_item_name, camp.campaign_name, creative.creative_name
from auction_log l
left join adv on adv.account_id = l.advertiser_id
left join sub on sub.sub_advertiser_id = l.sub_advertiser_id
left join li on li.line_item_id = l.line_item_id
left join camp on camp.campaign_id = l.campaign_id
left join creative on creative.code = cast(l.nativead_id as varchar) and creative.parent_id = l.campaign_id
"""

AUDIENCE_CTE = """
custom as (
    select code, arg_max(coalesce(display_name, name), struct_pack(s := segment_id, l := coalesce(display_name, name)))
        as custom_name,
        max(segment_id) as custom_segment_id
    from ad_lookups where lookup_type = 'custom_segment' group by code
),
rt as (select code, max(name) as rt_name from ad_lookups where lookup_type = 'rt_segment' group by code),
audience as (
    select coalesce(c.code, r.code) as code, case when c.code is not null then c.custom_name else r.rt_name end
        as audience_name, c.custom_segment_id
    from custom c full join rt r on r.code = c.code
)"""


def _names(kind: str, alias: str) -> str:
    return f"{alias} as (select code, max(name) as name from ad_lookups where lookup_type = '{kind}' group by code)"


LOOKUPS_CTE = f"""
{AUDIENCE_CTE},
{_names('dma', 'dma_names')},
{_names('tracker', 'trackers')},
{_names('network', 'networks')},
{_names('deal', 'deals')},
byod as (select distinct code from ad_lookups where lookup_type = 'byod_deal')"""

LOG_WITH_LOOKUPS = f"""
with {LOOKUPS_CTE}
select l.auction_id, l.matched_cseg_and_rt, a.audience_name, a.custom_segment_id, l.dma, d.name as dma_name,
    l.conv_tracker_id, case when trim(l.conv_tracker_id) <> '' then t.name end as conversion_name,
    l.network_id, n.name as network_name,
    case when b.code is not null then l.deal_id else '' end as deal_id, dl.name as deal_name
from auction_log l
left join audience a on a.code = l.matched_cseg_and_rt
left join dma_names d on d.code = l.dma
left join trackers t on t.code = l.conv_tracker_id
left join networks n on n.code = cast(l.network_id as varchar)
left join deals dl on dl.code = l.deal_id
left join byod b on b.code = l.deal_id
"""

AUDIENCE_REACH = f"""
with {AUDIENCE_CTE},
agg as (
    select advertiser_id, matched_cseg_and_rt, count(distinct uniq_imp_id) as reach, count(*) as impressions
    from auction_log where has_won = 1 group by all
)
select g.advertiser_id, g.matched_cseg_and_rt, a.audience_name, g.reach, g.impressions,
    g.impressions / nullif(g.reach, 0) as frequency
from agg g left join audience a on a.code = g.matched_cseg_and_rt
"""

TEXT_COLUMNS = [
    "auction_id", "request_time", "log_date", "shard", "advertiser_id", "sub_advertiser_id", "line_item_id",
    "campaign_id", "nativead_id", "uniq_imp_id", "request_duid_sha256", "most_associated_duid_sha256",
    "matched_cseg_and_rt", "dma", "conv_tracker_id", "deal_id", "network_id", "supply_inventory_type", "device_type",
    "cost", "has_won", "has_click", "has_conv", "has_ltconv", "has_secondary_conversion", "has_s_ltconv",
    "line_item_has_secondary_conversion_deduped", "advertiser_has_secondary_conversion_deduped", "country",
    "region", "zipcode", "ip_address", "ip_address_sha256", "device_dnt", "user_agent", "stats_click_time",
    "request_date", "request_hour",
]

STRING_TABLE_DELIVERY = f"""
with {LOCAL_CTE}
select {", ".join(f"coalesce(cast({c} as varchar), '') as {c}" for c in TEXT_COLUMNS)}
from local_events
"""

WAREHOUSE_TABLE_DELIVERY = f"""
with {LOCAL_CTE}
select auction_id, strftime(request_time, '%Y-%m-%d %H:%M:%S') as request_time,
    strftime(request_date, '%Y-%m-%d %H:%M:%S') as request_date, campaign_id, country, has_won, cost / 1e6 as cost,
    ip_address is not null as ip_shared, cost / 1000 as cpm
from local_events
"""

"""DuckDB SQL stating what the streaming jobs' sinks hold once every row is read, used to test them."""

from adsentry.plans import export_sql, identity_sql, marketing_sql

STREAMING_LOG_TOTALS = """
select log_date, shard, advertiser_id, sum(cost) / 1e6 as cost, cast(sum(has_won) as bigint) as imps,
    cast(sum(has_click) as bigint) as clicks, cast(sum(has_conv) as bigint) as conv,
    cast(sum(has_ltconv) as bigint) as ltconv
from auction_log group by all
"""

STREAMING_MASKED_EXPORT = export_sql.PRIVACY_MASKED_LOG

STREAMING_CONVERSION_DEDUPE = marketing_sql.DEDUPED_CONVERSIONS

STREAMING_STITCHED_LOG = identity_sql.STITCHED_LOG

STREAMING_CAMPAIGN_DAY_COUNTS = f"""
with {marketing_sql.CLEANED_EVENTS_CTE},
marked as (select *, loaded_at > event_at + interval 2 day as late from cleaned)
select campaign_id, cast(event_at as date) as event_date,
    count(*) filter (where not late and has_impression) as impressions,
    count(*) filter (where not late and has_click) as clicks,
    count(*) filter (where not late and has_conversion) as conversions,
    coalesce(sum(coalesce(cost_micros, 0)) filter (where not late), 0) / 1e6 as media_cost,
    count(*) filter (where late) as late_events
from marked group by all
"""

STREAMING_AUDIENCE_SATURATION = """
with auctions as (
    select distinct auction_id, line_item_id, uniq_imp_id, has_won from auction_log where has_won > 0 and uniq_imp_id is not null
),
users as (select line_item_id, uniq_imp_id, sum(has_won) as imps from auctions group by all)
select line_item_id, count(*) as reach, cast(sum(imps) as bigint) as impressions, sum(imps) / count(*) as avg_imp_per_user,
    count(*) filter (where imps >= 5) as users_5_plus, count(*) filter (where imps >= 10) as users_10_plus,
    count(*) filter (where imps >= 20) as users_20_plus
from users group by line_item_id
"""

"""DuckDB SQL stating the results of the conversion-path and delivery-quality jobs, used to test them."""

from adsentry.operators.delivery import REPORT_COLUMNS as REPORT_ORDER

CLEANED_EVENTS_CTE = """
cleaned as (
    select * exclude (event_type, has_conversion, has_impression, has_click, conversion_count_type),
        lower(trim(event_type)) as event_type,
        coalesce(has_conversion, lower(trim(event_type)) = 'conversion') as has_conversion,
        coalesce(has_impression, lower(trim(event_type)) = 'impression') as has_impression,
        coalesce(has_click, lower(trim(event_type)) = 'click') as has_click,
        coalesce(lower(trim(conversion_count_type)), 'multiple') as conversion_count_type
    from (select distinct * from marketing_events)
    where event_at is not null and not coalesce(is_test_event, false)
),
ranked as (
    select *, coalesce(conversion_event_id, event_id) as conv_id,
        row_number() over (partition by anonymous_user_id, conversion_tracker_id,
            coalesce(order_id, conversion_event_id, event_id) order by event_at, event_id) as conversion_rank
    from cleaned where has_conversion
),
deduped as (
    select event_id as source_event_id, conv_id as conversion_event_id, anonymous_user_id, conversion_tracker_id,
        campaign_id, order_id, event_at as conversion_at, cast(event_at as date) as conversion_date,
        coalesce(conversion_value, 0) as conversion_value, conversion_count_type,
        cast(conversion_rank as integer) as conversion_rank
    from ranked where conversion_count_type <> 'once' or conversion_rank = 1
)"""

CLEAN_CAMPAIGNS_CTE = """
camp as (
    select cast(campaign_id as varchar) as campaign_id,
        coalesce(trim(campaign_name), 'Unnamed Campaign') as campaign_name,
        coalesce(cast(account_id as varchar), 'No Account') as account_id,
        coalesce(trim(channel), 'Unknown') as channel, coalesce(trim(campaign_type), 'Unknown') as campaign_type,
        coalesce(trim(status), 'Unknown') as campaign_status, coalesce(trim(primary_goal), 'No Goal') as primary_goal,
        primary_goal_amount, coalesce(budget_amount, 0) as budget_amount,
        start_date as campaign_start_date, end_date as campaign_end_date
    from ad_campaigns where not coalesce(is_deleted, false)
)"""

DEDUPED_CONVERSIONS = f"""
with {CLEANED_EVENTS_CTE}
select * from deduped
"""

CLEAN_CAMPAIGNS = f"""
with {CLEAN_CAMPAIGNS_CTE}
select * from camp
"""

HOURS = "(epoch_us(r.conversion_at) - epoch_us(first_impression_at)) // 3600000000"
DAYS = "(epoch_us(r.conversion_at) - epoch_us(first_impression_at)) // 86400000000"

PATHS_CTE = f"""
{CLEANED_EVENTS_CTE},
{CLEAN_CAMPAIGNS_CTE},
kept as (
    select conversion_event_id, anonymous_user_id, conversion_tracker_id, campaign_id, conversion_at,
        max(conversion_value) as conversion_value
    from deduped group by all
),
touches as (select * from cleaned where has_impression or has_click),
rolled as (
    select k.conversion_event_id, k.anonymous_user_id, k.conversion_tracker_id, k.campaign_id, k.conversion_at,
        k.conversion_value,
        min(case when t.has_impression then t.event_at end) as first_impression_at,
        max(case when t.has_impression then t.event_at end) as last_impression_at,
        min(case when t.has_click then t.event_at end) as first_click_at,
        max(case when t.has_click then t.event_at end) as last_click_at,
        count(distinct case when t.has_impression then t.event_id end) as impression_touch_count,
        count(distinct case when t.has_click then t.event_id end) as click_touch_count,
        count(distinct t.campaign_id) as touched_campaign_count,
        count(distinct t.creative_id) as touched_creative_count,
        coalesce(sum(coalesce(t.cost_micros, 0)), 0) / 1e6 as pre_conversion_media_cost,
        string_agg(distinct coalesce(trim(t.supply_inventory_type), 'Unknown'), ' / '
            order by coalesce(trim(t.supply_inventory_type), 'Unknown')) as supply_inventory_type_list,
        string_agg(distinct coalesce(trim(t.device_type), 'Unknown'), ' / '
            order by coalesce(trim(t.device_type), 'Unknown')) as device_type_list
    from kept k left join touches t
        on t.anonymous_user_id = k.anonymous_user_id
        and t.event_at <= k.conversion_at and t.event_at >= k.conversion_at - interval 60 day
    group by all
),
paths as (
    select r.conversion_event_id, r.anonymous_user_id, r.conversion_tracker_id, r.campaign_id,
        coalesce(c.campaign_name, 'Unknown Campaign') as campaign_name,
        coalesce(c.account_id, 'No Account') as account_id,
        coalesce(c.channel, 'Unknown') as channel, coalesce(c.campaign_type, 'Unknown') as campaign_type,
        coalesce(c.primary_goal, 'No Goal') as primary_goal, coalesce(c.campaign_status, 'Unknown') as campaign_status,
        r.conversion_at, cast(r.conversion_at as date) as conversion_date, r.conversion_value,
        first_impression_at, last_impression_at, first_click_at, last_click_at,
        {HOURS} as hours_from_first_impression_to_conversion,
        (epoch_us(r.conversion_at) - epoch_us(first_click_at)) // 3600000000 as hours_from_first_click_to_conversion,
        case when first_impression_at is null then 'No prior impression'
            when {HOURS} < 24 then '< 1 day'
            when {DAYS} <= 5 then '1-5 days'
            when {DAYS} <= 10 then '6-10 days'
            when {DAYS} <= 20 then '11-20 days'
            when {DAYS} <= 30 then '21-30 days'
            else '> 30 days' end as impression_to_conversion_bucket,
        case when click_touch_count > 0 then 'Click path' when impression_touch_count > 0 then 'View path'
            else 'Conversion only' end as conversion_path_type,
        impression_touch_count > 0 as has_impression_before_conversion,
        click_touch_count > 0 as has_click_before_conversion,
        cast(impression_touch_count as bigint) as impression_touch_count,
        cast(click_touch_count as bigint) as click_touch_count,
        cast(touched_campaign_count as bigint) as touched_campaign_count,
        cast(touched_creative_count as bigint) as touched_creative_count,
        pre_conversion_media_cost, supply_inventory_type_list, device_type_list
    from rolled r left join camp c on c.campaign_id = r.campaign_id
)"""

CONVERSION_PATHS = f"""
with {PATHS_CTE}
select * from paths
"""

PATH_BUCKET_SUMMARY = f"""
with {PATHS_CTE}
select channel, campaign_type, conversion_path_type, impression_to_conversion_bucket,
    count(distinct conversion_event_id) as conversions, sum(conversion_value) as conversion_value,
    avg(hours_from_first_impression_to_conversion) as avg_hours_from_first_impression
from paths group by all
"""

REPORT_CTE = f"""
{PATHS_CTE},
delivery as (
    select activity_date, campaign_id, line_item_id,
        coalesce(impressions, 0) as impressions, coalesce(clicks, 0) as clicks,
        coalesce(conversions, 0) as conversions, coalesce(reach_count, 0) as reach_count,
        coalesce(media_cost, 0) as media_cost,
        coalesce(trim(supply_inventory_type), 'Unknown') as supply_inventory_type,
        coalesce(trim(device_type), 'Unknown') as device_type
    from daily_delivery where activity_date is not null
),
rollup as (
    select activity_date, campaign_id,
        cast(sum(impressions) as bigint) as impressions, cast(sum(clicks) as bigint) as clicks,
        cast(sum(conversions) as bigint) as platform_conversions, cast(sum(reach_count) as bigint) as reach_count,
        sum(media_cost) as media_cost, count(distinct line_item_id) as line_item_count,
        string_agg(distinct supply_inventory_type, ' / ' order by supply_inventory_type) as supply_inventory_type_list,
        string_agg(distinct device_type, ' / ' order by device_type) as device_type_list
    from delivery group by activity_date, campaign_id
),
conv as (
    select campaign_id, conversion_date, count(distinct conversion_event_id) as n, sum(conversion_value) as v,
        avg(hours_from_first_impression_to_conversion) as h,
        count(*) filter (where has_click_before_conversion) as clicks_n,
        count(*) filter (where has_impression_before_conversion and not has_click_before_conversion) as views_n
    from paths group by all
),
joined as (
    select r.activity_date, r.campaign_id,
        coalesce(c.campaign_name, 'Unknown Campaign') as campaign_name, coalesce(c.account_id, 'No Account') as account_id,
        coalesce(c.channel, 'Unknown') as channel, coalesce(c.campaign_type, 'Unknown') as campaign_type,
        coalesce(c.campaign_status, 'Unknown') as campaign_status, coalesce(c.primary_goal, 'No Goal') as primary_goal,
        c.primary_goal_amount, c.budget_amount, c.campaign_start_date, c.campaign_end_date,
        r.impressions, r.clicks, r.platform_conversions,
        cast(coalesce(v.n, 0) as bigint) as deduped_conversion_count, coalesce(v.v, 0) as deduped_conversion_value,
        r.reach_count, r.impressions / nullif(r.reach_count, 0) as average_frequency, r.media_cost,
        sum(r.media_cost) over (partition by r.campaign_id order by r.activity_date
            rows between unbounded preceding and current row) as cumulative_media_cost,
        r.clicks / nullif(r.impressions, 0) as click_through_rate,
        coalesce(v.n, 0) / nullif(r.clicks, 0) as click_to_conversion_rate,
        r.media_cost / nullif(coalesce(v.n, 0), 0) as cost_per_deduped_conversion,
        v.h as avg_hours_from_first_impression_to_conversion,
        cast(coalesce(v.clicks_n, 0) as bigint) as click_path_conversion_count,
        cast(coalesce(v.views_n, 0) as bigint) as view_path_conversion_count,
        cast(r.line_item_count as bigint) as line_item_count, r.supply_inventory_type_list, r.device_type_list
    from rollup r
    left join camp c on c.campaign_id = r.campaign_id
    left join conv v on v.campaign_id = r.campaign_id and v.conversion_date = r.activity_date
),
paced as (
    select *,
        case when campaign_start_date is not null and campaign_end_date is not null then
            greatest(least(activity_date, campaign_end_date) - campaign_start_date + 1, 0)
            / greatest(campaign_end_date - campaign_start_date + 1, 1) end as expected_budget_progress,
        cumulative_media_cost / nullif(budget_amount, 0) as actual_budget_progress
    from joined
),
flagged as (
    select *,
        primary_goal = 'No Goal' as has_missing_primary_goal,
        impressions > 0 and media_cost = 0 as has_delivery_without_spend,
        impressions = 0 and media_cost > 0 as has_spend_without_delivery,
        click_through_rate > 0.30 as has_unusually_high_click_through_rate,
        platform_conversions <> deduped_conversion_count as has_conversion_count_gap,
        abs(actual_budget_progress - expected_budget_progress) > 0.20 as has_budget_pacing_gap
    from paced
),
report as (
    select *,
        cast(100 - 20 * coalesce(has_missing_primary_goal, false)::int - 20 * coalesce(has_delivery_without_spend, false)::int
            - 20 * coalesce(has_spend_without_delivery, false)::int
            - 10 * coalesce(has_unusually_high_click_through_rate, false)::int
            - 15 * coalesce(has_conversion_count_gap, false)::int - 15 * coalesce(has_budget_pacing_gap, false)::int
            as integer) as reporting_health_score,
        case when has_missing_primary_goal then 'Missing goal' when has_delivery_without_spend then 'Delivery without spend'
            when has_spend_without_delivery then 'Spend without delivery' when has_conversion_count_gap then 'Conversion count gap'
            when has_budget_pacing_gap then 'Budget pacing gap' when has_unusually_high_click_through_rate then 'Rate outlier'
            else 'Looks clean' end as primary_health_note,
        cast(case when has_missing_primary_goal then 1 when has_delivery_without_spend then 2
            when has_spend_without_delivery then 3 when has_conversion_count_gap then 4
            when has_budget_pacing_gap then 5 when has_unusually_high_click_through_rate then 6
            else 999 end as integer) as primary_health_note_sort
    from flagged
)"""

REPORT_COLUMNS = ", ".join(c for c in REPORT_ORDER if c != "updated_timestamp")

CAMPAIGN_DELIVERY_QUALITY = f"""
with {REPORT_CTE}
select {REPORT_COLUMNS} from report
"""

DELIVERY_HEALTH_SCORE = f"""
with {REPORT_CTE}
select activity_date, campaign_id, has_missing_primary_goal, has_delivery_without_spend, has_spend_without_delivery,
    has_unusually_high_click_through_rate, has_conversion_count_gap, has_budget_pacing_gap, reporting_health_score,
    primary_health_note, primary_health_note_sort
from report
"""

CONVERSION_CREDIT_BY_CAMPAIGN = f"""
with {CLEANED_EVENTS_CTE},
touches as (
    select event_id, anonymous_user_id, event_at, campaign_id,
        case when cost_micros is null or isnan(cost_micros) then 0 else cost_micros end as cost
    from cleaned where has_impression or has_click
),
numbered as (select *, row_number() over () as conversion from deduped where anonymous_user_id is not null),
paths as (
    select conversion, t.campaign_id,
        case when isnan(conversion_value) then 0 else conversion_value end as value,
        row_number() over (partition by conversion order by event_at, event_id) as i,
        count(*) over (partition by conversion) as n
    from numbered c join touches t on t.anonymous_user_id = c.anonymous_user_id
        and t.event_at between c.conversion_at - interval 60 day and c.conversion_at
),
weighted as (
    select *, case when n = 1 then 1 when i in (1, n) then 0.4 else 0.2 / greatest(n - 2, 1) end as weight from paths
),
credit as (
    select campaign_id, case when i = 1 then value else 0 end as first_touch, case when i = n then value else 0 end as last_touch,
        value / n as even_touch, value * weight / sum(weight) over (partition by conversion) as weighted_touch
    from weighted
),
earned as (
    select campaign_id, sum(first_touch) as f, sum(last_touch) as l, sum(even_touch) as e, sum(weighted_touch) as w
    from credit group by campaign_id
),
spent as (select campaign_id, sum(cost) / 1e6 as media_cost from touches group by campaign_id)
select s.campaign_id, coalesce(f, 0.0)::double as first_touch_value, coalesce(l, 0.0)::double as last_touch_value,
    coalesce(e, 0.0)::double as even_touch_value, coalesce(w, 0.0)::double as weighted_value, media_cost
from spent s left join earned e on e.campaign_id is not distinct from s.campaign_id
"""

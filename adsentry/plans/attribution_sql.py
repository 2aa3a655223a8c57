"""DuckDB SQL stating the results of the campaign influence jobs, used to test them."""

DEALS_CTE = """
deals as (
    select * exclude (amount, rn), case when isnan(amount) then null else amount end as amount from (
        select *, row_number() over (partition by opportunity_id order by updated_at desc nulls last,
            case when isnan(amount) then null else amount end desc nulls last, close_date desc nulls last,
            account_id desc nulls last, stage_name desc nulls last, created_at desc nulls last) as rn
        from crm_opportunities
    ) where rn = 1
)"""

INFLUENCE_CTE = f"""
{DEALS_CTE},
touches as (
    select distinct touchpoint_id, opportunity_id, account_id, campaign_id,
        coalesce(campaign_type, 'Unknown') as campaign_type, coalesce(channel, 'Unknown') as channel, touch_date
    from (select distinct * from crm_touchpoints)
),
eligible as (
    select t.*, d.stage_name, d.close_date, d.amount
    from touches t join deals d on d.opportunity_id = t.opportunity_id and d.account_id = t.account_id
    where d.close_date is null or t.touch_date <= d.close_date
),
unique_touches as (
    select * exclude (rn) from (
        select *, row_number() over (partition by opportunity_id, account_id, campaign_id, channel, touch_date
            order by touchpoint_id) as rn from eligible
    ) where rn = 1
),
sequenced as (
    select *,
        cast(row_number() over (partition by opportunity_id order by touch_date asc nulls last, touchpoint_id)
            as integer) as touch_sequence,
        cast(count(*) over (partition by opportunity_id) as integer) as touch_count
    from unique_touches
),
flagged as (
    select *, touch_sequence = 1 as is_first_touch, touch_sequence = touch_count as is_last_touch,
        cast(floor((epoch_us(coalesce(close_date, timestamp '2026-10-01 00:00:00')) - epoch_us(touch_date))
            / 86400000000.0) as bigint) as days_before_close_or_today
    from sequenced
),
weighted as (
    select *, case when touch_count = 1 then 1.0 when is_first_touch or is_last_touch then 0.4
        else 0.2 / greatest(touch_count - 2, 1) end as raw_weight
    from flagged
),
influence as (
    select touchpoint_id, opportunity_id, account_id, campaign_id, campaign_type, channel, touch_date, stage_name,
        close_date, amount, touch_sequence, touch_count, is_first_touch, is_last_touch, days_before_close_or_today,
        case when is_first_touch then amount else 0.0 end as first_touch_influence,
        case when is_last_touch then amount else 0.0 end as last_touch_influence,
        amount / touch_count as even_touch_influence,
        raw_weight / sum(raw_weight) over (partition by opportunity_id) as position_weight,
        amount * raw_weight / sum(raw_weight) over (partition by opportunity_id) as weighted_influence
    from weighted
)"""

CAMPAIGN_INFLUENCE = f"""
with {INFLUENCE_CTE}
select * from influence
"""

SUMS = """count(*) as touchpoints, count(distinct opportunity_id) as opportunities,
    sum(first_touch_influence) as first_touch_pipeline, sum(last_touch_influence) as last_touch_pipeline,
    sum(even_touch_influence) as even_touch_pipeline, sum(weighted_influence) as weighted_pipeline"""

INFLUENCE_SUMMARY = f"""
with {INFLUENCE_CTE}
select campaign_type, channel, {SUMS} from influence group by campaign_type, channel
"""

TOP_INFLUENCE = f"""
with {INFLUENCE_CTE}
select campaign_type, channel, {SUMS} from influence group by campaign_type, channel
order by weighted_pipeline desc nulls last, campaign_type, channel limit 8
"""

INFLUENCE_BY_CAMPAIGN = f"""
with {INFLUENCE_CTE}
select campaign_id, {SUMS} from influence group by campaign_id
"""

QUALITY_CTE = f"""
{DEALS_CTE},
touches as (
    select touchpoint_id, opportunity_id, account_id, campaign_id,
        coalesce(campaign_type, 'Unknown') as campaign_type, coalesce(channel, 'Unknown') as channel, touch_date,
        count(*) over (partition by opportunity_id, account_id, campaign_id, coalesce(channel, 'Unknown'), touch_date)
            as key_rows
    from crm_touchpoints
),
quality as (
    select t.touchpoint_id, t.opportunity_id, t.account_id, t.campaign_id, t.campaign_type, t.channel, t.touch_date,
        case when d.close_date is not null and t.touch_date > d.close_date then 'touch_after_close'
            when t.touch_date is null then 'missing_touch_date'
            when t.campaign_type = 'Unknown' then 'missing_campaign_type'
            when d.opportunity_id is not null and t.account_id is distinct from d.account_id then 'account_mismatch'
            when d.opportunity_id is null then 'opportunity_not_found'
            when t.key_rows > 1 then 'duplicate_touchpoint' end as issue_type
    from touches t left join deals d on d.opportunity_id = t.opportunity_id
)"""

TOUCHPOINT_QUALITY = f"""
with {QUALITY_CTE}
select * from quality where issue_type is not null
"""

QUALITY_ISSUE_COUNTS = f"""
with {QUALITY_CTE}
select issue_type, count(*) as row_count from quality where issue_type is not null group by issue_type
"""

"""DuckDB SQL stating the results of the identity jobs, used to test them."""

from adsentry.plans.export_sql import AUDIENCE_CTE, HIERARCHY_CTE
from adsentry.plans.reach_sql import BUCKETS, NAMES_CTE, WINDOWS_VALUES, ZONES_CTE

SNAPSHOT_CTE = """
newest as (
    select snapshot_year, snapshot_month, snapshot_day, snapshot_hour from identity_graph
    order by snapshot_year desc, snapshot_month desc, snapshot_day desc, snapshot_hour desc limit 1
),
snapshot as (select g.luid, g.duids from identity_graph g join newest using (snapshot_year, snapshot_month,
    snapshot_day, snapshot_hour))"""

EDGES_CTE = f"""
{SNAPSHOT_CTE},
graph_edges as (
    select distinct trim(d.id) as duid, luid from (select luid, unnest(duids) as d from snapshot)
    where d.id is not null and trim(d.id) <> ''
),
log_devices as (
    select distinct duid from (
        select request_duid_sha256 as duid from auction_log union all
        select most_associated_duid_sha256 from auction_log
    ) where duid is not null and trim(duid) <> ''
),
edges as (select e.duid, e.luid from graph_edges e where e.duid in (select duid from log_devices)),
persons as (select duid, arg_min(luid, md5('42|' || duid || '|' || luid)) as luid from edges group by duid),
stitched as (
    select l.*, coalesce(r.luid, a.luid) as matched_luid,
        case when r.luid is not null then 'request_duid_sha256'
             when a.luid is not null then 'most_associated_duid_sha256' end as luid_match_source
    from auction_log l
    left join persons r on r.duid = l.request_duid_sha256
    left join persons a on a.duid = l.most_associated_duid_sha256
),
pairs as (select distinct luid, partner_id from partner_crosswalk where luid is not null and partner_id is not null),
picks as (
    select luid, arg_min(partner_id, md5('42|' || luid || '|' || partner_id)) as partner_id, count(*) as key_count
    from pairs where luid in (select matched_luid from stitched where matched_luid is not null)
    group by luid
)"""

LATEST_SNAPSHOT_SCAN = f"""
with {SNAPSHOT_CTE}
select luid, duids from snapshot
"""

CROSSWALK_SCAN = """
select distinct luid, partner_id from partner_crosswalk where luid is not null and partner_id is not null
"""

IDENTITY_EDGES = f"""
with {EDGES_CTE}
select duid, luid from edges
"""

STITCHED_LOG = f"""
with {EDGES_CTE}
select auction_id, advertiser_id, campaign_id, request_duid_sha256, most_associated_duid_sha256, matched_luid,
    luid_match_source
from stitched
"""

PARTNER_KEY_PICK = f"""
with {EDGES_CTE}
select luid, partner_id, key_count from picks
"""

IDENTITY_COLLISIONS = f"""
with {EDGES_CTE},
per_device as (select duid, count(distinct luid) as people from edges group by duid)
select count(*) as devices, count(*) filter (where people = 1) as single_person_devices,
    count(*) filter (where people >= 2) as multi_person_devices,
    (count(*) filter (where people = 1)) / nullif(count(*), 0) as single_person_share,
    (count(*) filter (where people >= 2)) / nullif(count(*), 0) as multi_person_share,
    cast(coalesce(max(people), 0) as bigint) as max_people_per_device
from per_device
"""

IDENTITY_MATCH_RATE_BY_CAMPAIGN = f"""
with {EDGES_CTE}
select advertiser_id, campaign_id, count(*) as row_count, count(matched_luid) as matched_rows,
    count(*) filter (where luid_match_source = 'request_duid_sha256') as request_matched_rows,
    count(matched_luid) / count(*) as match_rate
from stitched group by all
"""

PERSON_REACH_FREQUENCY = f"""
with {EDGES_CTE}
select line_item_id, count(distinct matched_luid) as people, count(distinct uniq_imp_id) as users,
    count(*) as impressions, count(matched_luid) as matched_impressions,
    count(matched_luid) / nullif(count(distinct matched_luid), 0) as people_frequency
from stitched where has_won = 1 group by all
"""

EXPORT_CTE = f"""
{EDGES_CTE},
{ZONES_CTE},
{HIERARCHY_CTE},
{AUDIENCE_CTE},
export_rows as (
    select s.*, p.partner_id, coalesce(z.zone_id, 'UTC') as zone_id
    from stitched s
    left join picks p on p.luid = s.matched_luid
    left join zones z on z.account_id = s.advertiser_id
    where s.has_won = 1 or s.has_click = 1 or s.has_conv = 1
)"""

IDENTITY_EXPORT = f"""
with {EXPORT_CTE}
select e.partner_id, e.line_item_id as campaign_id, li.line_item_name as campaign_name, e.campaign_id as ad_group_id,
    camp.campaign_name as ad_group_name, e.advertiser_id, sub.sub_advertiser_name as advertiser_name,
    e.supply_inventory_type as media_type, e.matched_cseg_and_rt as audience_id, a.audience_name,
    e.nativead_id as creative_id, creative.creative_name, e.device_type,
    case when e.has_click = 1 then 'click' when e.has_won = 1 then 'impression' end as event_type,
    e.auction_id as event_id, e.cost / 1e6 as total_cost,
    timezone(e.zone_id, timezone('UTC', e.request_time)) as "timestamp"
from export_rows e
left join sub on sub.sub_advertiser_id = e.sub_advertiser_id
left join li on li.line_item_id = e.line_item_id
left join camp on camp.campaign_id = e.campaign_id
left join creative on creative.code = cast(e.nativead_id as varchar) and creative.parent_id = e.campaign_id
left join audience a on a.code = e.matched_cseg_and_rt
"""

IDENTITY_FILL_RATES = f"""
with {EXPORT_CTE}
select count(*) as total_rows, count(matched_luid) as rows_with_luid, count(*) - count(matched_luid) as rows_without_luid,
    count(matched_luid) / nullif(count(*), 0) as luid_fill_rate, count(partner_id) as rows_with_partner_id,
    count(partner_id) / nullif(count(*), 0) as partner_fill_rate
from export_rows
"""

IDENTITY_CLUSTERS = f"""
with recursive {SNAPSHOT_CTE},
all_edges as (
    select distinct luid, trim(d.id) as duid from (select luid, unnest(duids) as d from snapshot)
    where d.id is not null and trim(d.id) <> ''
),
person_links as (
    select distinct a.luid as src, b.luid as dst from all_edges a join all_edges b on a.duid = b.duid
),
reach(src, dst) as (
    select luid, luid from snapshot
    union
    select r.src, l.dst from reach r join person_links l on l.src = r.dst
),
labels as (select src as luid, min(dst) as cluster_id from reach group by src),
people as (select cluster_id, count(*) as cluster_people from labels group by cluster_id),
devices as (
    select l.cluster_id, count(distinct e.duid) as cluster_devices
    from labels l join all_edges e on e.luid = l.luid group by l.cluster_id
)
select l.luid, l.cluster_id, p.cluster_people, cast(coalesce(d.cluster_devices, 0) as bigint) as cluster_devices
from labels l join people p using (cluster_id) left join devices d using (cluster_id)
"""

PERSON_FREQUENCY_CUMULATIVE = f"""
with {EDGES_CTE},
per_person as (
    select line_item_id as cg_id, matched_luid, cast(sum(has_won) as bigint) as imps
    from stitched where has_won > 0 and matched_luid is not null group by all
)
select cg_id, count(*) as people, sum(imps) / count(*) as avg_imp_per_person, cast(sum(imps) as bigint) as impressions,
    {", ".join(f"cast(count(*) filter (where imps >= {k}) as bigint) as freq_{k}_plus" for k in range(1, 51))}
from per_person group by cg_id
"""

PERSON_REACH_FREQUENCY_REPORT = f"""
with {EDGES_CTE},
{ZONES_CTE},
{NAMES_CTE},
windows(idx, label, first_day, last_day) as (values {WINDOWS_VALUES}),
won_local as (
    select s.*, cast(timezone(coalesce(z.zone_id, 'UTC'), timezone('UTC', s.request_time)) as date) as local_date
    from stitched s left join zones z on z.account_id = s.advertiser_id
    where s.has_won > 0 and s.matched_luid is not null
),
uf as (
    select w.label, line_item_id as cg_id, matched_luid, cast(sum(has_won) as bigint) as imps
    from won_local join windows w on local_date between w.first_day and w.last_day
    group by all
)
select uf.cg_id, n.cg_name, uf.label as "window", count(*) as people, sum(imps) / count(*) as avg_imp_per_person,
    cast(sum(imps) as bigint) as impressions, {BUCKETS}
from uf left join names n on n.cg_id = uf.cg_id
group by uf.cg_id, n.cg_name, uf.label
"""


def _keys_under(nth: int, name: str) -> str:
    """Partner key of each delivered event under the nth newest snapshot."""
    return f"""
{name}_edges as (
    select distinct trim(d.id) as duid, luid from (
        select luid, unnest(duids) as d from identity_snapshots join ranked using (snapshot_year, snapshot_month, snapshot_day,
            snapshot_hour) where place = {nth}
    ) where d.id is not null and trim(d.id) <> ''
),
{name}_persons as (select duid, arg_min(luid, md5('42|' || duid || '|' || luid)) as luid from {name}_edges group by duid),
{name} as (
    select auction_id, partner_id from events
        left join {name}_persons r on r.duid = request_duid_sha256
        left join {name}_persons a on a.duid = most_associated_duid_sha256
        left join keys k on k.luid = coalesce(r.luid, a.luid)
)"""


IDENTITY_EXPORT_CORRECTIONS = f"""
with ranked as (
    select *, row_number() over (order by snapshot_year desc, snapshot_month desc, snapshot_day desc, snapshot_hour desc) as place
    from (select distinct snapshot_year, snapshot_month, snapshot_day, snapshot_hour from identity_snapshots)
),
events as (
    select distinct auction_id, request_duid_sha256, most_associated_duid_sha256 from auction_log
    where has_won = 1 or has_click = 1 or has_conv = 1
),
keys as (
    select luid, arg_min(partner_id, md5('42|' || luid || '|' || partner_id)) as partner_id from partner_crosswalk
    where luid is not null and partner_id is not null group by luid
),
{_keys_under(1, "after_it")},
{_keys_under(2, "before_it")}
select auction_id, b.partner_id as old_partner_id, a.partner_id as new_partner_id,
    case when b.partner_id is null then 'added' when a.partner_id is null then 'removed' else 'replaced' end as correction
from before_it b join after_it a using (auction_id) where b.partner_id is distinct from a.partner_id
"""

WITHDRAWN_PEOPLE_ERASURE = f"""
with {EDGES_CTE},
latest as (
    select snapshot_year, snapshot_month, snapshot_day, snapshot_hour from identity_snapshots
    order by snapshot_year desc, snapshot_month desc, snapshot_day desc, snapshot_hour desc limit 1
),
present as (select luid from identity_snapshots join latest using (snapshot_year, snapshot_month, snapshot_day, snapshot_hour)),
graph_rows as (select luid from identity_graph union all select luid from identity_snapshots),
withdrawn as (
    select distinct luid from graph_rows where luid is not null and luid not in (select luid from present)
        and (select count(*) from identity_snapshots) > 0
)
select luid, (select count(*) from stitched s where s.matched_luid = w.luid) as log_rows,
    (select count(*) from graph_rows g where g.luid = w.luid) as graph_rows,
    (select count(*) from partner_crosswalk c where c.luid = w.luid) as crosswalk_rows,
    (select partner_id from picks p where p.luid = w.luid) as partner_id
from withdrawn w
"""

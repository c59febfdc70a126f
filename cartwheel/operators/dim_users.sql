-- One row per user over the four event types.
with staged as (
    select *, cast(occurred_at as date) as date_key
    from (select *, case when regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?(?:Z|[+-]\d{2}:\d{2})?')
        then try_cast(case when regexp_matches("timestamp", '(?:Z|[+-]\d{2}:\d{2})$') then "timestamp"
                           when regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}[T ]') then "timestamp" || 'Z'
                           else "timestamp" || 'T00:00:00Z' end as timestamptz) at time zone 'UTC'
    end as occurred_at from lake_events)
)
select
    user_id,
    min(occurred_at) as first_seen_at,
    max(occurred_at) as last_seen_at,
    count(distinct session_id) as total_visits,
    count(distinct date_key) as active_days,
    first(coalesce(ad_source, 'unknown') order by occurred_at, coalesce(ad_source, 'unknown'), coalesce(campaign_id, 'organic'))
        filter (where event_type = 'ad_click' and occurred_at is not null) as first_ad_source,
    first(coalesce(campaign_id, 'organic') order by occurred_at, coalesce(ad_source, 'unknown'), coalesce(campaign_id, 'organic'))
        filter (where event_type = 'ad_click' and occurred_at is not null) as first_campaign_id,
    first(device order by occurred_at desc, device desc) filter (where device is not null and occurred_at is not null) as last_device,
    first(location order by occurred_at desc, location desc) filter (where location is not null and occurred_at is not null) as last_location
from staged
where event_type in ('page_view', 'add_to_cart', 'purchase', 'ad_click') and user_id is not null
group by user_id

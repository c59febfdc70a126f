-- Distinct clicks and users per UTC day, source, campaign and location.
with staged as (
    select *, cast(occurred_at as date) as date_key
    from (select *, case when regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?(?:Z|[+-]\d{2}:\d{2})?')
        then try_cast(case when regexp_matches("timestamp", '(?:Z|[+-]\d{2}:\d{2})$') then "timestamp"
                           when regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}[T ]') then "timestamp" || 'Z'
                           else "timestamp" || 'T00:00:00Z' end as timestamptz) at time zone 'UTC'
    end as occurred_at from lake_events)
),
clicks as (
    select date_key as click_date, coalesce(ad_source, 'unknown') as ad_source,
           coalesce(campaign_id, 'organic') as campaign_id, location, event_id, user_id
    from staged where event_type = 'ad_click'
)
select click_date, ad_source, campaign_id, location,
       cast(count(distinct event_id) as bigint) as total_clicks,
       cast(count(distinct user_id) as bigint) as unique_users_reached
from clicks
group by 1, 2, 3, 4

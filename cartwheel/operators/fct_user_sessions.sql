-- Activity, revenue and flags per user per UTC day.
with staged as (
    select *, cast(occurred_at as date) as date_key
    from (select *, case when regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?(?:Z|[+-]\d{2}:\d{2})?')
        then try_cast(case when regexp_matches("timestamp", '(?:Z|[+-]\d{2}:\d{2})$') then "timestamp"
                           when regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}[T ]') then "timestamp" || 'Z'
                           else "timestamp" || 'T00:00:00Z' end as timestamptz) at time zone 'UTC'
    end as occurred_at from lake_events)
),
events as (
    select * from staged where event_type in ('page_view', 'add_to_cart', 'purchase', 'ad_click')
),
sessions as (
    select
        date_key as session_date,
        user_id,
        min(occurred_at) as session_start_at,
        max(occurred_at) as session_end_at,
        cast(date_sub('second', min(occurred_at), max(occurred_at)) as bigint) as session_duration_seconds,
        cast(count_if(event_type = 'page_view') as bigint) as total_page_views,
        cast(count_if(event_type = 'add_to_cart') as bigint) as total_cart_adds,
        cast(count_if(event_type = 'purchase') as bigint) as total_purchases,
        cast(count_if(event_type = 'ad_click') as bigint) as total_ad_clicks,
        cast(sum(cast(case when event_type = 'purchase' then price else 0.0 end as decimal(18, 4))) as double) as total_session_revenue,
        bool_or(event_type = 'purchase') as is_buyer,
        bool_or(event_type = 'ad_click') as is_ad_traffic,
        count(*) = 1 and count_if(event_type = 'purchase') = 0 as is_bounce
    from events
    group by 1, 2
)
select * from sessions

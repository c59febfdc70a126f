-- One row per purchase.
with staged as (
    select *, cast(occurred_at as date) as date_key
    from (select *, case when regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?(?:Z|[+-]\d{2}:\d{2})?')
        then try_cast(case when regexp_matches("timestamp", '(?:Z|[+-]\d{2}:\d{2})$') then "timestamp"
                           when regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}[T ]') then "timestamp" || 'Z'
                           else "timestamp" || 'T00:00:00Z' end as timestamptz) at time zone 'UTC'
    end as occurred_at from lake_events)
),
sales as (
    select event_id as transaction_id, user_id, occurred_at as transaction_time, product_name,
           price as revenue, location
    from staged where event_type = 'purchase'
)
select * from sales

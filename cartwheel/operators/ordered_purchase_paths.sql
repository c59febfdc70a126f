-- Each step's time is found by looking up the earliest event that is not before the last step.
with staged as (
    select *, cast(occurred_at as date) as date_key
    from (select *, case when regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?(?:Z|[+-]\d{2}:\d{2})?')
        then try_cast(case when regexp_matches("timestamp", '(?:Z|[+-]\d{2}:\d{2})$') then "timestamp"
                           when regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}[T ]') then "timestamp" || 'Z'
                           else "timestamp" || 'T00:00:00Z' end as timestamptz) at time zone 'UTC'
    end as occurred_at from lake_events)
),
events as (
    select event_type, user_id, product_id, occurred_at from staged
    where user_id is not null and product_id is not null and occurred_at is not null
),
viewed as (select user_id, product_id, min(occurred_at) as t1 from events where event_type = 'page_view' group by all),
steps as (
    select *, (select min(c.occurred_at) from events c where c.event_type = 'add_to_cart'
        and c.user_id = v.user_id and c.product_id = v.product_id and c.occurred_at >= v.t1) as t2
    from viewed v
),
paths as (
    select *, (select min(p.occurred_at) from events p where p.event_type = 'purchase'
        and p.user_id = s.user_id and p.product_id = s.product_id and p.occurred_at >= s.t2) as t3
    from steps s
)
select product_id, count(*) as viewers, count(t2) as carters, count(t3) as buyers,
    median(epoch_us(t3) - epoch_us(t1)) / 1000000.0 as median_seconds
from paths group by product_id

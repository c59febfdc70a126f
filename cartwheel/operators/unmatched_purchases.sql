-- Purchases without a page view on the same UTC day, location and product.
with staged as (
    select *, cast(occurred_at as date) as date_key
    from (select *, case when regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?(?:Z|[+-]\d{2}:\d{2})?')
        then try_cast(case when regexp_matches("timestamp", '(?:Z|[+-]\d{2}:\d{2})$') then "timestamp"
                           when regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}[T ]') then "timestamp" || 'Z'
                           else "timestamp" || 'T00:00:00Z' end as timestamptz) at time zone 'UTC'
    end as occurred_at from lake_events)
)
select p.event_id, p.user_id, p.occurred_at, p.date_key, p.location, p.product_id, p.price
from staged p
where p.event_type = 'purchase'
  and not exists (
    select 1 from staged v
    where v.event_type = 'page_view' and v.date_key = p.date_key
      and v.location = p.location and v.product_id = p.product_id
  )

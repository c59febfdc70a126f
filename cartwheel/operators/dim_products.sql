-- One row per product of the catalog or of views, cart adds and purchases.
with staged as (
    select *
    from (select *, case when regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?(?:Z|[+-]\d{2}:\d{2})?')
        then try_cast(case when regexp_matches("timestamp", '(?:Z|[+-]\d{2}:\d{2})$') then "timestamp"
                           when regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}[T ]') then "timestamp" || 'Z'
                           else "timestamp" || 'T00:00:00Z' end as timestamptz) at time zone 'UTC'
    end as occurred_at from lake_events)
    where event_type in ('page_view', 'add_to_cart', 'purchase') and product_id is not null
),
ids as (select product_id from staged union select product_id from product_catalog)
select
    ids.product_id,
    c.product_id is not null as in_catalog,
    case when c.product_id is not null then c.product_name else
        (select s.product_name from staged s where s.product_id = ids.product_id and s.product_name is not null and occurred_at is not null
         order by occurred_at desc, s.product_name desc limit 1) end as product_name,
    case when c.product_id is not null then c.category else
        (select s.category from staged s where s.product_id = ids.product_id and s.category is not null and occurred_at is not null
         order by occurred_at desc, s.category desc limit 1) end as category,
    case when c.product_id is not null then c.price else
        (select s.price from staged s where s.product_id = ids.product_id and s.price is not null and occurred_at is not null
         order by occurred_at desc, s.price desc limit 1) end as list_price,
    e.first_seen_at, e.last_seen_at, e.lowest_price, e.highest_price
from ids
left join product_catalog c on c.product_id = ids.product_id
left join (
    select product_id, min(occurred_at) as first_seen_at, max(occurred_at) as last_seen_at,
           min(price) as lowest_price, max(price) as highest_price
    from staged group by product_id
) e on e.product_id = ids.product_id

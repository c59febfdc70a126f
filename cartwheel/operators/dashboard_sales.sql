-- Sales by every choice of day, location and product, down to the grand total.
with sales as (
    select cast(occurred_at as date) as sale_date, location, product_name, user_id, price
    from (select *, case when regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?(?:Z|[+-]\d{2}:\d{2})?')
        then try_cast(case when regexp_matches("timestamp", '(?:Z|[+-]\d{2}:\d{2})$') then "timestamp"
                           when regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}[T ]') then "timestamp" || 'Z'
                           else "timestamp" || 'T00:00:00Z' end as timestamptz) at time zone 'UTC'
    end as occurred_at from lake_events)
    where event_type = 'purchase'
)
select
    grouping(sale_date) = 0 as by_date,
    grouping(location) = 0 as by_location,
    grouping(product_name) = 0 as by_product,
    sale_date, location, product_name,
    count(*) as sales,
    count(distinct user_id) as buyers,
    cast(coalesce(sum(cast(price as decimal(18, 4))), 0) as double) as revenue
from sales
group by cube (sale_date, location, product_name)
having count(*) > 0

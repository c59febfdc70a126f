-- Cells whose page views carry more than one (name, category) pair.
with staged as (
    select *, cast(occurred_at as date) as date_key
    from (select *, case when regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?(?:Z|[+-]\d{2}:\d{2})?')
        then try_cast(case when regexp_matches("timestamp", '(?:Z|[+-]\d{2}:\d{2})$') then "timestamp"
                           when regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}[T ]') then "timestamp" || 'Z'
                           else "timestamp" || 'T00:00:00Z' end as timestamptz) at time zone 'UTC'
    end as occurred_at from lake_events)
)
select date_key, location, product_id,
       cast(count(distinct (product_name, category)) as bigint) as variants,
       cast(count(*) as bigint) as views
from staged
where event_type = 'page_view' and date_key is not null and location is not null and product_id is not null
group by 1, 2, 3
having count(distinct (product_name, category)) > 1

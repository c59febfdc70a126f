-- Page views per UTC weekday and hour, with a global rank.
with staged as (
    select *, cast(occurred_at as date) as date_key
    from (select *, case when regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?(?:Z|[+-]\d{2}:\d{2})?')
        then try_cast(case when regexp_matches("timestamp", '(?:Z|[+-]\d{2}:\d{2})$') then "timestamp"
                           when regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}[T ]') then "timestamp" || 'Z'
                           else "timestamp" || 'T00:00:00Z' end as timestamptz) at time zone 'UTC'
    end as occurred_at from lake_events)
),
slots as (
    select dayofweek(occurred_at) as weekday, dayname(occurred_at) as day_name,
           cast(hour(occurred_at) as bigint) as hour_of_day, cast(count(*) as bigint) as total_events
    from staged where event_type = 'page_view'
    group by 1, 2, 3
)
select day_name, hour_of_day, total_events,
       cast(rank() over (order by total_events desc) as bigint) as traffic_rank
from slots
order by weekday, hour_of_day

-- Stored events per UTC arrival day and lag in days.
with staged as (
    select *, cast(occurred_at as date) as date_key
    from (select *, case when regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?(?:Z|[+-]\d{2}:\d{2})?')
        then try_cast(case when regexp_matches("timestamp", '(?:Z|[+-]\d{2}:\d{2})$') then "timestamp"
                           when regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}[T ]') then "timestamp" || 'Z'
                           else "timestamp" || 'T00:00:00Z' end as timestamptz) at time zone 'UTC'
    end as occurred_at from lake_events)
)
select cast(stored_at at time zone 'UTC' as date) as arrival_date,
       cast(cast(stored_at at time zone 'UTC' as date) - date_key as integer) as lag_days,
       cast(count(*) as bigint) as events,
       cast(count(distinct user_id) as bigint) as distinct_users
from staged
group by 1, 2

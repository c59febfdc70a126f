-- Objects, distinct users and first and last write time per lake partition.
select event_type, year, month, day,
       cast(count(*) as bigint) as objects,
       cast(count(distinct user_id) as bigint) as distinct_users,
       min(stored_at) as first_stored_at,
       max(stored_at) as last_stored_at
from lake_events
group by 1, 2, 3, 4

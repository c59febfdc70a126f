-- Deliveries, distinct ids, redeliveries and distinct bodies per UTC publish day.
select cast(publish_time at time zone 'UTC' as date) as publish_date,
       cast(count(*) as bigint) as deliveries,
       cast(count(distinct message_id) as bigint) as distinct_messages,
       cast(count(*) - count(distinct message_id) as bigint) as redeliveries,
       cast(count(distinct data) as bigint) as distinct_bodies,
       cast(count_if(data is null) as bigint) as null_bodies
from event_messages
group by 1

-- Delivered messages as they are.
select message_id, publish_time, data from event_messages

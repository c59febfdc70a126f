-- Lake rows of one event type, exact match, with the path columns.
select event_id, event_type, session_id, user_id, "timestamp", device, location, product_id, product_name, category, price, ad_source, campaign_id, year, month, day
from lake_events
where event_type = 'ad_click'

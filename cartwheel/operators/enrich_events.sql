-- Lake rows with the catalog values of their product.
select l.event_id, l.event_type, l.year, l.month, l.day, l.product_id, l.product_name, l.category, l.price,
       c.product_name as catalog_name, c.category as catalog_category, c.price as list_price
from lake_events l
left join product_catalog c on l.product_id = c.product_id

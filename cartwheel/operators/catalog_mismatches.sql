-- Per catalog product: events disagreeing with its name, category or list price.
select l.product_id,
       cast(count(*) as bigint) as events,
       cast(count_if(l.product_name is distinct from c.product_name) as bigint) as name_differs,
       cast(count_if(l.category is distinct from c.category) as bigint) as category_differs,
       cast(count_if(l.price is distinct from c.price) as bigint) as price_differs
from lake_events l
join product_catalog c on l.product_id = c.product_id
group by 1

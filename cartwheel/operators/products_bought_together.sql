with bought as (
    select distinct user_id, product_id from lake_events
    where event_type = 'purchase' and user_id is not null and product_id is not null
),
buyers as (select product_id, count(*) as n from bought group by all),
pairs as (
    select a.product_id as product_a, b.product_id as product_b, count(*) as buyers_both
    from bought a join bought b on a.user_id = b.user_id and a.product_id < b.product_id group by all
)
select product_a, product_b, buyers_both, a.n as buyers_a, b.n as buyers_b,
    cast(buyers_both as double) * (select count(distinct user_id) from bought) / (cast(a.n as double) * b.n) as lift
from pairs join buyers a on a.product_id = product_a join buyers b on b.product_id = product_b

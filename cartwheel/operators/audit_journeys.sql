-- Funnel flags per visit.
with staged as (
    select *, cast(occurred_at as date) as date_key
    from (select *, case when regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?(?:Z|[+-]\d{2}:\d{2})?')
        then try_cast(case when regexp_matches("timestamp", '(?:Z|[+-]\d{2}:\d{2})$') then "timestamp"
                           when regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}[T ]') then "timestamp" || 'Z'
                           else "timestamp" || 'T00:00:00Z' end as timestamptz) at time zone 'UTC'
    end as occurred_at from lake_events)
),
visits as (
    select session_id,
           count(distinct user_id) > 1 as several_users,
           count(distinct product_id) > 1 as several_products,
           count_if(event_type = 'page_view') > 0 as has_view,
           count_if(event_type = 'add_to_cart') > 0 as has_cart,
           count_if(event_type = 'purchase') > 0 as has_purchase,
           min(case when event_type = 'page_view' then occurred_at end) as first_view,
           min(case when event_type = 'add_to_cart' then occurred_at end) as first_cart,
           min(case when event_type = 'purchase' then occurred_at end) as first_purchase,
           count_if(event_type = 'ad_click' and (ad_source is null or campaign_id is null)) > 0 as ad_click_incomplete
    from staged
    where event_type in ('page_view', 'add_to_cart', 'purchase', 'ad_click') and session_id is not null
    group by 1
),
flags as (
    select session_id, several_users, several_products,
           has_cart and (not has_view or coalesce(first_cart < first_view, false)) as cart_without_view,
           has_purchase and (not has_view or not has_cart or coalesce(first_purchase < first_view, false)
                             or coalesce(first_purchase < first_cart, false)) as purchase_without_view_and_cart,
           ad_click_incomplete
    from visits
)
select *, not (several_users or several_products or cart_without_view or purchase_without_view_and_cart
               or ad_click_incomplete) as passes
from flags

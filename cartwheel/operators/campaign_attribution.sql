-- Every purchase with all earlier clicks of its buyer, of which the latest gets the credit.
with staged as (
    select *, cast(occurred_at as date) as date_key
    from (select *, case when regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?(?:Z|[+-]\d{2}:\d{2})?')
        then try_cast(case when regexp_matches("timestamp", '(?:Z|[+-]\d{2}:\d{2})$') then "timestamp"
                           when regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}[T ]') then "timestamp" || 'Z'
                           else "timestamp" || 'T00:00:00Z' end as timestamptz) at time zone 'UTC'
    end as occurred_at from lake_events)
),
clicks as (
    select user_id, occurred_at, coalesce(ad_source, 'unknown') as ad_source, coalesce(campaign_id, 'organic') as campaign_id
    from staged where event_type = 'ad_click'
),
purchases as (
    select row_number() over () as n, user_id, occurred_at, price from staged where event_type = 'purchase'
),
credited as (
    select p.n, p.user_id, p.price, c.ad_source, c.campaign_id
    from purchases p left join clicks c on c.user_id = p.user_id and c.occurred_at <= p.occurred_at
    qualify row_number() over (partition by p.n order by c.occurred_at desc, c.ad_source desc, c.campaign_id desc) = 1
),
sales as (
    select ad_source, campaign_id, count(*) as purchases, count(distinct user_id) as buyers,
        cast(coalesce(sum(cast(price as decimal(18, 4))), 0) as double) as revenue
    from credited group by all
),
reach as (select ad_source, campaign_id, count(*) as clicks from clicks group by all)
select
    coalesce(r.ad_source, s.ad_source) as ad_source,
    coalesce(r.campaign_id, s.campaign_id) as campaign_id,
    coalesce(clicks, 0) as clicks,
    coalesce(purchases, 0) as purchases,
    coalesce(buyers, 0) as buyers,
    coalesce(revenue, 0.0) as revenue,
    case when clicks > 0 then coalesce(revenue, 0.0) / clicks end as revenue_per_click
from reach r full join sales s on r.ad_source = s.ad_source and r.campaign_id = s.campaign_id

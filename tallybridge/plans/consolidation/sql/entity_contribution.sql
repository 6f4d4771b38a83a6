WITH priced AS (
    SELECT p.*, CASE WHEN p.currency = 'USD' THEN 1 ELSE f.rate END AS rate
    FROM entity_gmv AS p
    LEFT JOIN fx_rates AS f
        ON f.scenario = 'base' AND f.currency = p.currency AND f.month_start = p.month_start
),
entities AS (
    SELECT group_id, month_start, entity_id, last(entity_name ORDER BY posting_id) AS name,
           coalesce(sum(gmv * rate), 0) * 0.12 AS revenue, count(*) - count(gmv * rate) AS unpriced
    FROM priced GROUP BY ALL
)
SELECT group_id, month_start, entity_id, regexp_replace(name, ' Marketplace', '') AS label,
       round(revenue)::DOUBLE AS usd_revenue,
       100 * revenue / nullif(sum(revenue) OVER (PARTITION BY group_id, month_start), 0)
           AS share_pct,
       unpriced AS unpriced_postings
FROM entities

WITH priced AS (
    SELECT p.*, CASE WHEN p.currency = 'USD' THEN 1 ELSE f.rate END AS rate
    FROM entity_gmv AS p
    LEFT JOIN fx_rates AS f
        ON f.scenario = 'base' AND f.currency = p.currency AND f.month_start = p.month_start
)
SELECT group_id, month_start, count(*) AS postings,
       count(*) - count(gmv * rate) AS unpriced_postings,
       (coalesce(sum(gmv * rate), 0) * 0.12)::DOUBLE AS gross_revenue,
       (coalesce(sum(gmv * rate), 0) * 0.12 * 0.98 - 150)::DOUBLE AS net_revenue,
       (coalesce(sum(gmv * rate) FILTER (WHERE date_diff('month', month_start, posted_at) >= 2), 0)
           * 0.12)::DOUBLE AS late_revenue
FROM priced
GROUP BY ALL

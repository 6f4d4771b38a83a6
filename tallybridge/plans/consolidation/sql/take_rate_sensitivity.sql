WITH priced AS (
    SELECT p.*, CASE WHEN p.currency = 'USD' THEN 1 ELSE f.rate END AS rate
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT scenario) FROM fx_rates)) AS scenario FROM entity_gmv
    ) AS p
    LEFT JOIN fx_rates AS f USING (scenario, currency, month_start)
)
SELECT group_id, month_start, scenario, coalesce(sum(gmv * rate), 0)::DOUBLE AS usd_gmv,
       0.0098 * usd_gmv AS net_per_point,
       CASE WHEN usd_gmv > 0 THEN 15000 / (0.98 * usd_gmv) END AS break_even_pct,
       count(*) - count(gmv * rate) AS unpriced_postings
FROM priced
GROUP BY group_id, month_start, scenario

WITH priced AS (
    SELECT p.*, CASE WHEN p.currency = 'USD' THEN 1 ELSE f.rate END AS rate
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT scenario) FROM fx_rates)) AS scenario FROM entity_gmv
    ) AS p
    LEFT JOIN fx_rates AS f USING (scenario, currency, month_start)
)
SELECT group_id, entity_id, currency, month_start, scenario, sum(p.gmv)::DOUBLE AS gmv,
       rate::DOUBLE AS fx_rate, (sum(p.gmv) * 0.12)::DOUBLE AS local_revenue,
       (sum(p.gmv) * 0.12 * rate)::DOUBLE AS usd_revenue, rate IS NULL AS rate_missing
FROM priced AS p
GROUP BY group_id, entity_id, currency, month_start, scenario, rate

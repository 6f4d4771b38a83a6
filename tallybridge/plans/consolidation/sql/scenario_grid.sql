WITH priced AS (
    SELECT p.*, CASE WHEN p.currency = 'USD' THEN 1 ELSE f.rate END AS rate
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT scenario) FROM fx_rates)) AS scenario FROM entity_gmv
    ) AS p
    LEFT JOIN fx_rates AS f USING (scenario, currency, month_start)
),
grid AS (
    SELECT group_id, month_start, scenario, take_rate_bps,
           coalesce(sum(gmv * rate), 0) * take_rate_bps * 0.0001 AS gross,
           count(*) - count(gmv * rate) AS unpriced
    FROM (SELECT *, unnest(range(800, 1501, 50))::INT AS take_rate_bps FROM priced)
    GROUP BY group_id, month_start, scenario, take_rate_bps
)
SELECT group_id, month_start, scenario, take_rate_bps, gross::DOUBLE AS gross_revenue,
       (gross * 0.02)::DOUBLE AS elimination, (gross * 0.98 - 150)::DOUBLE AS net_revenue,
       unpriced AS unpriced_postings
FROM grid

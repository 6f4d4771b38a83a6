WITH priced AS (
    SELECT p.*, CASE WHEN p.currency = 'USD' THEN 1 ELSE f.rate END AS rate
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT scenario) FROM fx_rates)) AS scenario FROM entity_gmv
    ) AS p
    LEFT JOIN fx_rates AS f USING (scenario, currency, month_start)
),
months AS (
    SELECT group_id, month_start, scenario, count(DISTINCT entity_id) AS entities,
           count(*) - count(gmv * rate) AS unpriced_postings,
           coalesce(sum(gmv * rate), 0) * 0.12 AS gross
    FROM priced GROUP BY ALL
)
SELECT * EXCLUDE (gross), gross::DOUBLE AS gross_revenue, (gross * 0.02)::DOUBLE AS elimination,
       150::DOUBLE AS overhead, (gross * 0.98 - 150)::DOUBLE AS net_revenue
FROM months

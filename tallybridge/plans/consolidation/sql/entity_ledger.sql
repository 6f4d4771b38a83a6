WITH priced AS (
    SELECT p.*, CASE WHEN p.currency = 'USD' THEN 1 ELSE f.rate END AS rate
    FROM entity_gmv AS p
    LEFT JOIN fx_rates AS f
        ON f.scenario = 'base' AND f.currency = p.currency AND f.month_start = p.month_start
),
books AS (
    SELECT group_id, entity_id, currency, month_start, rate, sum(gmv) AS total
    FROM priced GROUP BY ALL
)
SELECT group_id, entity_id, currency, month_start, unnest([1, 2, 3, 4, 5]) AS line_num,
       unnest(['gmv', 'take_rate_pct', 'local_revenue', 'fx_rate', 'usd_revenue']) AS line_item,
       unnest([total::DOUBLE, 12, total * 0.12, rate, total * 0.12 * rate]) AS amount
FROM books

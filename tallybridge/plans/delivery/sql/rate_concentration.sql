WITH recent AS (
    SELECT * FROM unit_weekly QUALIFY week_num > max(week_num) OVER (PARTITION BY network_id) - 4
),
units AS (
    SELECT network_id, unit_id, region, sum((actual_rate - plan_rate) * plan_volume) AS effect
    FROM recent GROUP BY ALL HAVING effect > 0
)
SELECT network_id, (row_number() OVER by_effect)::INT AS place, unit_id, region,
       effect::DOUBLE AS rate_effect,
       100 * effect / sum(effect) OVER network AS share_pct,
       100 * sum(effect) OVER by_effect / sum(effect) OVER network AS cumulative_share_pct
FROM units
WINDOW network AS (PARTITION BY network_id),
       by_effect AS (PARTITION BY network_id ORDER BY effect DESC, unit_id, region NULLS LAST)
QUALIFY place <= 5

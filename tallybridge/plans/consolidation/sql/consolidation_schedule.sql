WITH priced AS (
    SELECT p.*, CASE WHEN p.currency = 'USD' THEN 1 ELSE f.rate END AS rate
    FROM entity_gmv AS p
    LEFT JOIN fx_rates AS f
        ON f.scenario = 'base' AND f.currency = p.currency AND f.month_start = p.month_start
),
entities AS (
    SELECT group_id, month_start, entity_id,
           (coalesce(sum(gmv * rate), 0) * 0.12)::DECIMAL(30, 12) AS revenue,
           count(*) = count(gmv * rate) AS complete
    FROM priced GROUP BY ALL
),
months AS (
    SELECT group_id, month_start, count(*) AS n, sum(revenue)::DECIMAL(30, 10) AS gross,
           bool_and(complete) AS complete
    FROM entities GROUP BY ALL
),
lines AS (
    SELECT group_id, month_start,
           row_number() OVER (PARTITION BY group_id, month_start ORDER BY entity_id) AS n,
           'entity' AS line_item, entity_id, revenue AS signed, complete
    FROM entities
    UNION ALL
    SELECT group_id, month_start, n + unnest([1, 2, 3, 4]),
           unnest(['gross', 'elimination', 'overhead', 'net']), NULL,
           unnest([gross, -0.02 * gross, -150, 0.98 * gross - 150]), complete
    FROM months
)
SELECT group_id, month_start, n::INT AS line_num, line_item, entity_id, signed::DOUBLE AS amount,
       format(if(signed < 0, '(${:,}K)', '${:,}K'), round(abs(signed))::BIGINT) AS shown, complete
FROM lines

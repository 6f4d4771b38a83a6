WITH months AS (SELECT DISTINCT group_id, month_start FROM entity_gmv),
pairs AS (
    SELECT m.group_id, m.month_start, p.month_start AS prior_month
    FROM months AS m
    JOIN months AS p
        ON p.group_id = m.group_id AND p.month_start = m.month_start - INTERVAL 12 MONTH
),
rates AS (SELECT * FROM fx_rates WHERE scenario = 'base'),
postings AS (
    SELECT m.group_id, m.month_start, gmv, p.month_start = m.month_start AS is_now,
           if(p.currency = 'USD', 1, r1.rate) AS now, if(p.currency = 'USD', 1, r0.rate) AS earlier,
           gmv IS NOT NULL AND now IS NOT NULL AND earlier IS NOT NULL AS used
    FROM pairs AS m
    JOIN entity_gmv AS p
        ON p.group_id = m.group_id AND p.month_start IN (m.month_start, m.prior_month)
    LEFT JOIN rates AS r1 ON r1.currency = p.currency AND r1.month_start = m.month_start
    LEFT JOIN rates AS r0 ON r0.currency = p.currency AND r0.month_start = m.prior_month
),
totals AS (
    SELECT group_id, month_start,
           coalesce(sum(gmv * now) FILTER (WHERE used AND is_now), 0) * 0.12 AS r,
           coalesce(sum(gmv * earlier) FILTER (WHERE used AND NOT is_now), 0) * 0.12 AS p,
           coalesce(sum(gmv * earlier) FILTER (WHERE used AND is_now), 0) * 0.12 AS c,
           count(*) FILTER (WHERE NOT used) AS skipped_postings
    FROM postings GROUP BY ALL
)
SELECT group_id, month_start, r::DOUBLE AS revenue, p::DOUBLE AS prior_revenue,
       c::DOUBLE AS constant_revenue, (r - c)::DOUBLE AS fx_effect,
       100 * (r - p) / nullif(p, 0) AS growth_pct,
       100 * (c - p) / nullif(p, 0) AS constant_growth_pct, skipped_postings
FROM totals

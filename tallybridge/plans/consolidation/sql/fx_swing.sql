WITH postings AS (
    SELECT posting_id, group_id, p.month_start,
           gmv * if(p.currency = 'USD', 1, max(rate) FILTER (WHERE scenario = 'strong')) AS strong,
           gmv * if(p.currency = 'USD', 1, max(rate) FILTER (WHERE scenario = 'base')) AS base,
           gmv * if(p.currency = 'USD', 1, max(rate) FILTER (WHERE scenario = 'weak')) AS weak,
           strong + base + weak IS NOT NULL AS used
    FROM entity_gmv AS p LEFT JOIN fx_rates USING (currency, month_start)
    GROUP BY posting_id, group_id, p.month_start, p.currency, gmv
),
months AS (
    SELECT group_id, month_start,
           coalesce(sum(strong) FILTER (WHERE used), 0) * 0.12 * 0.98 - 150 AS s,
           coalesce(sum(base) FILTER (WHERE used), 0) * 0.12 * 0.98 - 150 AS b,
           coalesce(sum(weak) FILTER (WHERE used), 0) * 0.12 * 0.98 - 150 AS w,
           count(*) FILTER (WHERE NOT used) AS unpriced_postings
    FROM postings GROUP BY ALL
)
SELECT group_id, month_start, s::DOUBLE AS net_strong, b::DOUBLE AS net_base, w::DOUBLE AS net_weak,
       100 * (w - s) / nullif(b, 0) AS swing_pct, unpriced_postings
FROM months

WITH priced AS (
    SELECT p.*, CASE WHEN p.currency = 'USD' THEN 1 ELSE f.rate END AS rate
    FROM (SELECT *, unnest(['strong', 'base', 'weak']) AS scenario FROM entity_gmv) AS p
    LEFT JOIN fx_rates AS f USING (scenario, currency, month_start)
),
usable AS (
    SELECT * FROM priced
    QUALIFY count(gmv * rate) OVER (PARTITION BY posting_id) = 3
),
currencies AS (
    SELECT group_id, month_start, currency,
           sum(gmv * rate) FILTER (WHERE scenario = 'base') AS base,
           sum(gmv * rate) FILTER (WHERE scenario = 'weak')
               - sum(gmv * rate) FILTER (WHERE scenario = 'strong') AS swing
    FROM usable GROUP BY ALL
)
SELECT group_id, month_start, currency, (0.12 * base)::DOUBLE AS base_revenue,
       100 * base / nullif(sum(base) OVER (PARTITION BY group_id, month_start), 0) AS share_pct,
       (0.98 * 0.12 * swing)::DOUBLE AS net_swing
FROM currencies

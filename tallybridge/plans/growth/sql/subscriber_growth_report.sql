WITH reports AS (SELECT DISTINCT * FROM financials),
segments AS (SELECT DISTINCT * FROM segment_years),
totals AS (
    SELECT company_id, fiscal_year, round(sum(subscribers), 1) AS paying FROM segments GROUP BY ALL
),
years AS (
    SELECT *, round((100 * operating_income / nullif(revenue, 0))::DECIMAL(30, 10), 1) AS margin
    FROM reports LEFT JOIN totals USING (company_id, fiscal_year)
)
SELECT y.company_id, y.fiscal_year, y.paying::DOUBLE AS subscribers,
       (y.paying - p.paying)::DOUBLE AS net_adds, y.revenue::DOUBLE AS revenue,
       round((100 * (y.revenue - p.revenue) / nullif(p.revenue, 0))::DECIMAL(38, 10), 1)::DOUBLE
           AS revenue_growth_pct,
       y.margin::DOUBLE AS margin_pct, (100 * (y.margin - p.margin))::DOUBLE AS margin_change_bps,
       y.margin >= 25 AS high_margin,
       round((1000 * y.revenue / nullif(y.paying, 0))::DECIMAL(38, 10))::DOUBLE
           AS revenue_per_subscriber,
       round((1000 * y.revenue / nullif(y.paying, 0) / 12)::DECIMAL(38, 10), 2)::DOUBLE
           AS blended_arpu
FROM years AS y
LEFT JOIN years AS p ON p.company_id = y.company_id AND p.fiscal_year = y.fiscal_year - 1

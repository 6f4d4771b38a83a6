WITH segments AS (SELECT DISTINCT * FROM segment_years),
lines AS (
    SELECT company_id, fiscal_year, segment, false AS is_total, revenue AS r, direct_cost AS c
    FROM segments
    UNION ALL
    SELECT company_id, fiscal_year, 'Total', true,
           sum(revenue) FILTER (WHERE direct_cost IS NOT NULL),
           sum(direct_cost) FILTER (WHERE revenue IS NOT NULL)
    FROM segments GROUP BY company_id, fiscal_year
)
SELECT company_id, fiscal_year, segment, is_total, r::DOUBLE AS revenue, c::DOUBLE AS direct_cost,
       (r - c)::DOUBLE AS profit, 100 * (r - c) / nullif(r, 0) AS margin_pct
FROM lines

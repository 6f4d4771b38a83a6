WITH reports AS (SELECT DISTINCT * FROM financials),
segments AS (SELECT DISTINCT * FROM segment_years),
summed AS (
    SELECT company_id, fiscal_year, sum(revenue) AS total, count(*) = count(revenue) AS whole
    FROM segments GROUP BY ALL
)
SELECT company_id, fiscal_year, r.revenue::DOUBLE AS revenue, total::DOUBLE AS segment_revenue,
       (total - r.revenue)::DOUBLE AS gap, 100 * gap / nullif(abs(r.revenue), 0) AS gap_pct,
       CASE WHEN r.revenue IS NULL THEN 'not_reported'
            WHEN whole IS NULL THEN 'no_segments'
            WHEN NOT whole THEN 'incomplete'
            WHEN 200 * abs(total - r.revenue) > abs(r.revenue) THEN 'differs'
            ELSE 'ties' END AS status
FROM reports AS r
FULL JOIN summed USING (company_id, fiscal_year)

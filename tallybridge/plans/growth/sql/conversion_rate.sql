WITH reports AS (SELECT DISTINCT * FROM financials),
segments AS (SELECT DISTINCT * FROM segment_years),
totals AS (SELECT company_id, fiscal_year, sum(subscribers) AS paying FROM segments GROUP BY ALL),
years AS (
    SELECT company_id, fiscal_year, paying::DOUBLE AS subscribers,
           reports.active_users::DOUBLE AS active_users,
           100 * paying / nullif(reports.active_users, 0) AS conversion_pct
    FROM reports LEFT JOIN totals USING (company_id, fiscal_year)
)
SELECT y.*,
       round((y.conversion_pct - p.conversion_pct)::DECIMAL(38, 11), 4)::DOUBLE AS change_points
FROM years AS y
LEFT JOIN years AS p ON p.company_id = y.company_id AND p.fiscal_year = y.fiscal_year - 1

WITH reports AS (SELECT DISTINCT * FROM financials),
prices AS (
    SELECT company_id, fiscal_year, sum(subscribers * s.arpu) / nullif(sum(subscribers), 0) AS arpu
    FROM (SELECT DISTINCT * FROM segment_years) AS s
    WHERE subscribers IS NOT NULL AND s.arpu IS NOT NULL
    GROUP BY company_id, fiscal_year
)
SELECT company_id, fiscal_year, arpu, arpu * gross_margin / nullif(monthly_churn, 0) AS ltv,
       1000 * marketing_cost / nullif(gross_adds, 0) AS cac, ltv / nullif(cac, 0) AS ltv_to_cac,
       cac / nullif(arpu * gross_margin, 0) AS payback_months
FROM reports
LEFT JOIN prices USING (company_id, fiscal_year)

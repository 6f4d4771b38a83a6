SELECT guid_id, company_id, ticker, q.fiscal_year, quarter_label, metric,
       kpi_value::DOUBLE AS guidance
FROM guidance AS g
JOIN fiscal_quarters AS q USING (quarter_id)
LEFT JOIN companies USING (company_id)
WHERE q.fiscal_year <= 2024 AND NOT EXISTS (
    SELECT 1 FROM actuals AS a
    WHERE a.company_id = g.company_id AND a.quarter_id = g.quarter_id AND a.metric = g.metric
        AND a.kpi_value IS NOT NULL
)

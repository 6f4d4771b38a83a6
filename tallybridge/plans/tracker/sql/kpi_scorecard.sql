WITH guided AS (
    SELECT * FROM guidance
    WHERE company_id IS NOT NULL AND quarter_id IS NOT NULL AND metric IS NOT NULL
    QUALIFY guid_id = max(guid_id) OVER (PARTITION BY company_id, quarter_id, metric)
),
reported AS (
    SELECT * FROM actuals
    WHERE company_id IS NOT NULL AND quarter_id IS NOT NULL AND metric IS NOT NULL
    QUALIFY actual_id = max(actual_id) OVER (PARTITION BY company_id, quarter_id, metric)
),
logged AS (
    SELECT * FROM variance_log
    WHERE company_id IS NOT NULL AND quarter_id IS NOT NULL AND metric IS NOT NULL
    QUALIFY log_id = max(log_id) OVER (PARTITION BY company_id, quarter_id, metric)
)
SELECT company_id, quarter_id, metric, quarter_label,
       g.kpi_value::DOUBLE AS guidance, a.kpi_value::DOUBLE AS actual,
       round(a.kpi_value - g.kpi_value, 1)::DOUBLE AS variance, g.unit, status
FROM guided AS g
JOIN reported AS a USING (company_id, quarter_id, metric)
JOIN fiscal_quarters USING (quarter_id)
LEFT JOIN logged USING (company_id, quarter_id, metric)

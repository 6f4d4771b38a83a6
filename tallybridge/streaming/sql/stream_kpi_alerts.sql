WITH guided AS (
    SELECT * FROM guidance
    WHERE company_id IS NOT NULL AND quarter_id IS NOT NULL AND metric IS NOT NULL
    QUALIFY guid_id = max(guid_id) OVER (PARTITION BY company_id, quarter_id, metric)
),
reported AS (
    SELECT * FROM actuals
    WHERE company_id IS NOT NULL AND quarter_id IS NOT NULL AND metric IS NOT NULL
    QUALIFY actual_id = max(actual_id) OVER (PARTITION BY company_id, quarter_id, metric)
)
SELECT company_id, quarter_id, metric, guid_id, actual_id,
       g.kpi_value::DOUBLE AS guidance, a.kpi_value::DOUBLE AS actual,
       (a.kpi_value - g.kpi_value)::DOUBLE AS variance,
       if(variance > 0, 'above', 'below') AS direction
FROM guided AS g
JOIN reported AS a USING (company_id, quarter_id, metric)
WHERE 20 * abs(a.kpi_value - g.kpi_value) > abs(g.kpi_value)

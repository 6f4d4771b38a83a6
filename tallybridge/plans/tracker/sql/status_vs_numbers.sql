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
SELECT log_id, company_id, quarter_id, metric,
       CASE status WHEN 'Above' THEN 'Beat' WHEN 'Below' THEN 'Missed' ELSE status END AS label,
       (a.kpi_value - g.kpi_value)::DOUBLE AS variance,
       CASE WHEN variance IS NULL THEN NULL
            WHEN variance = 0 THEN false
            WHEN label = 'Beat' THEN (variance > 0) = (metric IN ('Op_Expense', 'Churn_Rate'))
            WHEN label = 'Missed' THEN (variance < 0) = (metric IN ('Op_Expense', 'Churn_Rate'))
            ELSE false END AS contradicted
FROM variance_log
LEFT JOIN guided AS g USING (company_id, quarter_id, metric)
LEFT JOIN reported AS a USING (company_id, quarter_id, metric)

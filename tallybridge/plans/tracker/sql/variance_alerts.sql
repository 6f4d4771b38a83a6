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
calendar AS (
    SELECT quarter_id, lag(quarter_id) OVER (ORDER BY fiscal_year, quarter_label) AS prior_id
    FROM fiscal_quarters
),
figures AS (
    SELECT r.company_id, r.quarter_id, r.metric, r.kpi_value AS a, g.kpi_value AS b,
           e.kpi_value AS p
    FROM reported AS r
    JOIN calendar USING (quarter_id)
    LEFT JOIN guided AS g USING (company_id, quarter_id, metric)
    LEFT JOIN reported AS e
        ON e.company_id = r.company_id AND e.metric = r.metric AND e.quarter_id = prior_id
)
SELECT company_id, quarter_id, metric, a::DOUBLE AS actual, b::DOUBLE AS budget,
       p::DOUBLE AS prior_actual,
       100 * (a - b) / nullif(abs(b), 0) AS budget_pct,
       100 * (a - p) / nullif(abs(p), 0) AS prior_pct,
       coalesce(20 * abs(a - b) > nullif(abs(b), 0), false) AS budget_alert,
       coalesce(20 * abs(a - p) > nullif(abs(p), 0), false) AS prior_alert
FROM figures

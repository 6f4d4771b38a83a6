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
    SELECT *, row_number() OVER (ORDER BY fiscal_year, quarter_label) AS n FROM fiscal_quarters
),
figures AS (
    SELECT company_id, quarter_id, metric, fiscal_year, quarter_label, n,
           guided.kpi_value AS g, reported.kpi_value AS a,
           n - count(*) FILTER (WHERE a >= g) OVER (PARTITION BY company_id, metric ORDER BY n)
               AS run
    FROM guided
    JOIN reported USING (company_id, quarter_id, metric)
    JOIN calendar USING (quarter_id)
    WHERE metric IN ('Revenue', 'Op_Income') AND g IS NOT NULL AND a IS NOT NULL
)
SELECT company_id, quarter_id, metric, fiscal_year, quarter_label,
       (sum(g) OVER so_far)::DOUBLE AS ytd_guidance, (sum(a) OVER so_far)::DOUBLE AS ytd_actual,
       (sum(a - g) OVER so_far)::DOUBLE AS ytd_variance,
       (count(*) FILTER (WHERE a >= g) OVER (PARTITION BY company_id, metric, run ORDER BY n))::INT
           AS streak
FROM figures
WINDOW so_far AS (PARTITION BY company_id, metric, fiscal_year ORDER BY n)

WITH entries AS (
    SELECT company_id, fiscal_year, entry.*
    FROM (
        SELECT *, unnest(kpi_store) AS entry, generate_subscripts(kpi_store, 1) AS n FROM companies
    )
    WHERE entry.metric IS NOT NULL
    QUALIFY n = max(n) OVER (PARTITION BY company_id, entry.metric)
),
reported AS (
    SELECT * FROM actuals
    WHERE company_id IS NOT NULL AND quarter_id IS NOT NULL AND metric IS NOT NULL
    QUALIFY actual_id = max(actual_id) OVER (PARTITION BY company_id, quarter_id, metric)
),
filed AS (
    SELECT company_id, quarter_id, metric, actual[p] AS kpi_value, unit
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS p FROM entries) AS e
    JOIN fiscal_quarters AS q ON q.fiscal_year = e.fiscal_year AND q.quarter_label = 'Q' || p
    WHERE actual[p] IS NOT NULL
),
merged AS (
    SELECT company_id, quarter_id, metric, r.kpi_value AS previous_value, r.unit AS previous_unit,
           f.kpi_value AS filed_value, f.unit AS filed_unit,
           CASE WHEN f.kpi_value IS NULL THEN 'kept'
                WHEN r.actual_id IS NULL THEN 'inserted'
                WHEN f.kpi_value IS DISTINCT FROM r.kpi_value THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM reported AS r FULL JOIN filed AS f USING (company_id, quarter_id, metric)
)
SELECT company_id, quarter_id, metric,
       if(action IN ('kept', 'unchanged'), previous_value, filed_value) AS kpi_value,
       if(action IN ('kept', 'unchanged'), previous_unit, filed_unit) AS unit,
       previous_value, action
FROM merged

WITH reports AS (SELECT DISTINCT * FROM financials),
segments AS (SELECT DISTINCT * FROM segment_years),
totals AS (SELECT company_id, fiscal_year, sum(subscribers) AS paying FROM segments GROUP BY ALL),
base AS (
    SELECT company_id, fiscal_year AS base_year, active_users AS users, paying, revenue AS sales
    FROM reports LEFT JOIN totals USING (company_id, fiscal_year)
    QUALIFY fiscal_year = max(fiscal_year) OVER (PARTITION BY company_id)
),
cases AS (
    SELECT *, unnest(['bull', 'base', 'bear']) AS scenario, unnest([1.15, 1.08, 0.98]) AS factor
    FROM base
)
SELECT company_id, scenario, base_year + ahead AS fiscal_year, base_year,
       users * pow(factor, ahead) AS active_users, paying * pow(factor, ahead) AS subscribers,
       sales * pow(factor, ahead) AS revenue
FROM (SELECT *, unnest([1, 2, 3]) AS ahead FROM cases)

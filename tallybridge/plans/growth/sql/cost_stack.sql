WITH years AS (
    SELECT DISTINCT *, coalesce(content_cost, 0) + coalesce(marketing_cost, 0) AS total
    FROM financials
)
SELECT company_id, fiscal_year, unnest(['content', 'marketing']) AS cost_line,
       unnest([content_cost, marketing_cost])::DOUBLE AS amount,
       unnest([coalesce(content_cost, 0), total])::DOUBLE AS stack_top, total::DOUBLE AS total_spend
FROM years

WITH reports AS (SELECT DISTINCT * FROM financials),
budgets AS (
    SELECT y.company_id, y.fiscal_year, y.revenue AS sales, y.operating_income AS income,
           unnest(['bull', 'base', 'bear']) AS scenario,
           p.revenue * unnest([1.15, 1.08, 0.98]) AS budget,
           p.operating_income / p.revenue + unnest([0.01, 0, -0.01]) AS margin
    FROM reports AS y
    JOIN reports AS p ON p.company_id = y.company_id AND p.fiscal_year = y.fiscal_year - 1
    WHERE p.revenue > 0 AND y.revenue IS NOT NULL
)
SELECT company_id, fiscal_year, scenario, budget::DOUBLE AS budget_revenue,
       sales::DOUBLE AS revenue, 100 * (sales - budget) / budget AS revenue_variance_pct,
       budget * margin AS budget_income, income::DOUBLE AS operating_income,
       income - budget * margin AS income_variance,
       rank() OVER (PARTITION BY company_id, fiscal_year ORDER BY abs(sales - budget)) = 1
           AS is_closest
FROM budgets

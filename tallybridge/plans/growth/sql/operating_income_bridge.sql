WITH reports AS (SELECT DISTINCT * FROM financials)
SELECT y.company_id, y.fiscal_year, p.operating_income::DOUBLE AS prior_operating_income,
       y.operating_income::DOUBLE AS operating_income,
       (y.revenue - p.revenue) * (p.operating_income / p.revenue) AS revenue_effect,
       y.revenue * (p.content_cost / p.revenue) - y.content_cost AS content_effect,
       y.revenue * (p.marketing_cost / p.revenue) - y.marketing_cost AS marketing_effect,
       y.operating_income - p.operating_income - revenue_effect - coalesce(content_effect, 0)
           - coalesce(marketing_effect, 0) AS other_effect
FROM reports AS y
JOIN reports AS p ON p.company_id = y.company_id AND p.fiscal_year = y.fiscal_year - 1
WHERE y.revenue IS NOT NULL AND p.revenue > 0
    AND y.operating_income - p.operating_income IS NOT NULL

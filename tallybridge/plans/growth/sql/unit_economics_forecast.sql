WITH reports AS (SELECT DISTINCT * FROM financials),
prices AS (
    SELECT company_id, fiscal_year, sum(subscribers * arpu) / nullif(sum(subscribers), 0) AS price
    FROM (SELECT DISTINCT * FROM segment_years WHERE arpu IS NOT NULL)
    GROUP BY ALL
),
base AS (
    SELECT company_id, fiscal_year AS base_year, price * gross_margin AS profit, monthly_churn,
           1000 * marketing_cost / nullif(gross_adds, 0) AS spend
    FROM reports JOIN prices USING (company_id, fiscal_year)
    WHERE profit * monthly_churn > 0 AND spend > 0
    QUALIFY fiscal_year = max(fiscal_year) OVER (PARTITION BY company_id)
),
cases AS (
    SELECT *, unnest(['bull', 'base', 'bear']) AS scenario, unnest([0.95, 1, 1.05]) AS churn_factor,
           unnest([1, 1.03, 1.06]) AS cost_factor
    FROM base
)
SELECT company_id, scenario, base_year + ahead AS fiscal_year, base_year,
       profit / (monthly_churn * pow(churn_factor, ahead)) AS ltv,
       spend * pow(cost_factor, ahead) AS cac, ltv / cac AS ltv_to_cac,
       cac / profit AS payback_months
FROM (SELECT *, unnest([1, 2, 3]) AS ahead FROM cases)

WITH reports AS (SELECT DISTINCT * FROM financials),
segments AS (SELECT DISTINCT * FROM segment_years),
series AS (
    SELECT company_id, fiscal_year, unnest(['revenue', 'operating_income', 'net_income']) AS metric,
           unnest([revenue, operating_income, net_income])::DOUBLE AS amount
    FROM reports
    UNION ALL
    SELECT company_id, fiscal_year, 'subscribers', round(sum(subscribers), 1)::DOUBLE
    FROM segments GROUP BY company_id, fiscal_year
),
ends AS (
    SELECT company_id, metric, min(fiscal_year) AS first_year, max(fiscal_year) AS latest_year,
           arg_min(amount, fiscal_year) AS v0, arg_max(amount, fiscal_year) AS v1
    FROM series WHERE amount IS NOT NULL GROUP BY ALL
)
SELECT e.company_id, e.metric, first_year, latest_year, v1 AS latest_value, p.amount AS prior_value,
       CASE WHEN p.amount > 0
            THEN round((100 * (v1 - p.amount) / p.amount)::DECIMAL(38, 10), 1)::DOUBLE
       END AS yoy_pct,
       CASE WHEN v0 > 0 AND v1 >= 0 AND latest_year > first_year THEN round(
           (100 * (pow(v1 / v0, 1 / (latest_year - first_year)) - 1))::DECIMAL(38, 10), 1)::DOUBLE
       END AS cagr_pct
FROM ends AS e
LEFT JOIN series AS p
    ON p.company_id = e.company_id AND p.metric = e.metric AND p.fiscal_year = latest_year - 1

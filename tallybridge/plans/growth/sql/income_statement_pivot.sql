WITH lines AS (
    SELECT company_id, fiscal_year, unnest([1, 2, 3, 4, 5, 6]) AS line_num,
           unnest(['revenue', 'operating_income', 'net_income', 'operating_margin', 'content_cost',
                   'marketing_cost']) AS metric,
           unnest([revenue, operating_income, net_income,
                   round((100 * operating_income / nullif(revenue, 0))::DECIMAL(30, 10), 1),
                   content_cost, marketing_cost])::DOUBLE AS amount
    FROM financials
    WHERE fiscal_year BETWEEN 2020 AND 2024
)
SELECT company_id, line_num, metric,
       max(amount) FILTER (WHERE fiscal_year = 2020) AS fy2020,
       max(amount) FILTER (WHERE fiscal_year = 2021) AS fy2021,
       max(amount) FILTER (WHERE fiscal_year = 2022) AS fy2022,
       max(amount) FILTER (WHERE fiscal_year = 2023) AS fy2023,
       max(amount) FILTER (WHERE fiscal_year = 2024) AS fy2024
FROM lines
GROUP BY ALL

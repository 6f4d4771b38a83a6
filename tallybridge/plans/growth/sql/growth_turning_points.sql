WITH reports AS (SELECT DISTINCT * FROM financials),
segments AS (SELECT DISTINCT * FROM segment_years WHERE subscribers IS NOT NULL),
adds AS (
    SELECT company_id, a.fiscal_year, sum(a.subscribers - b.subscribers) AS net
    FROM segments AS a
    JOIN segments AS b USING (company_id, segment)
    WHERE b.fiscal_year = a.fiscal_year - 1
    GROUP BY ALL
),
leaders AS (
    FROM segments AS a
    WHERE NOT EXISTS (
        FROM segments AS b
        WHERE b.company_id = a.company_id AND b.fiscal_year = a.fiscal_year
            AND b.segment <> a.segment AND b.subscribers >= a.subscribers)
)
SELECT company_id, fiscal_year, 'first_profit' AS event, NULL::VARCHAR AS segment,
       operating_income::DOUBLE AS amount
FROM reports AS a
WHERE operating_income > 0 AND (
    SELECT bool_and(b.operating_income <= 0) FROM reports AS b
    WHERE b.company_id = a.company_id AND b.fiscal_year < a.fiscal_year)
UNION ALL
SELECT company_id, a.fiscal_year, 'profit_squeeze', NULL, a.operating_income
FROM reports AS a
JOIN reports AS b USING (company_id)
WHERE b.fiscal_year = a.fiscal_year - 1 AND a.revenue > b.revenue
    AND a.operating_income < b.operating_income
UNION ALL
SELECT company_id, fiscal_year, 'subscriber_decline', NULL, net FROM adds WHERE net < 0
UNION ALL
SELECT company_id, fiscal_year, 'record_net_adds', NULL, net
FROM adds AS a
WHERE net > 0 AND (
    SELECT bool_and(b.net < a.net) FROM adds AS b
    WHERE b.company_id = a.company_id AND b.fiscal_year < a.fiscal_year)
UNION ALL
SELECT company_id, a.fiscal_year, 'new_leader', a.segment, a.subscribers
FROM leaders AS a
JOIN leaders AS b USING (company_id)
WHERE b.fiscal_year = a.fiscal_year - 1 AND a.segment <> b.segment

WITH reports AS (SELECT DISTINCT * FROM financials),
segments AS (SELECT DISTINCT * FROM segment_years),
totals AS (
    SELECT company_id, fiscal_year, sum(subscribers) AS subscribers FROM segments GROUP BY ALL
),
members AS (
    SELECT company_id, sector, revenue,
           [subscribers::DOUBLE, revenue, 100 * operating_income / nullif(revenue, 0),
            1000 * revenue / nullif(subscribers, 0) / 12, content_cost] AS figures
    FROM reports LEFT JOIN totals USING (company_id, fiscal_year) JOIN companies USING (company_id)
    WHERE reports.fiscal_year = 2024 AND sector IS NOT NULL
),
leaders AS (
    SELECT sector,
           list({'id': company_id, 'figures': figures}
                ORDER BY revenue DESC NULLS LAST, company_id)[:4]
               AS largest
    FROM members GROUP BY sector
),
compared AS (
    SELECT *, [c FOR c IN largest IF c.id <> company_id] AS peers, unnest([1, 2, 3, 4, 5]) AS line
    FROM members JOIN leaders USING (sector)
)
SELECT company_id,
       ['subscribers', 'revenue', 'operating_margin', 'blended_arpu', 'content_cost'][line]
           AS metric,
       figures[line] AS own_value,
       peers[1].id AS peer_1_id, peers[1].figures[line] AS peer_1,
       peers[2].id AS peer_2_id, peers[2].figures[line] AS peer_2,
       peers[3].id AS peer_3_id, peers[3].figures[line] AS peer_3
FROM compared

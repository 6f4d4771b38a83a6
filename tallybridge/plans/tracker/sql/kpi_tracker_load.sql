WITH entries AS (
    SELECT company_id, fiscal_year, entry.*
    FROM (
        SELECT *, unnest(kpi_store) AS entry, generate_subscripts(kpi_store, 1) AS n FROM companies
    )
    WHERE entry.metric IS NOT NULL
    QUALIFY n = max(n) OVER (PARTITION BY company_id, entry.metric)
)
SELECT company_id, quarter_id, metric, try_strptime(period_end, '%b %d %Y')::DATE AS period_end,
       guidance[p] AS guidance, actual[p] AS actual, unit, status[p] AS status,
       notes[p] AS analyst_note
FROM (SELECT *, unnest([1, 2, 3, 4]) AS p FROM entries) AS e
JOIN fiscal_quarters AS q ON q.fiscal_year = e.fiscal_year AND q.quarter_label = 'Q' || p
WHERE p <= greatest(len(e.guidance), len(e.actual), len(e.status), len(e.notes))

WITH entries AS (
    SELECT company_id, fiscal_year, entry.*
    FROM (
        SELECT *, unnest(kpi_store) AS entry, generate_subscripts(kpi_store, 1) AS n FROM companies
    )
    WHERE entry.metric IS NOT NULL
    QUALIFY n = max(n) OVER (PARTITION BY company_id, entry.metric)
),
quarters AS (
    SELECT company_id, metric, higher_is_better, p, guidance[p] AS g, actual[p] AS a,
           status[p] AS status, notes[p] AS analyst_note
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS p FROM entries)
)
SELECT company_id, metric, 'Q' || p AS quarter_label, g::DOUBLE AS guidance, a::DOUBLE AS actual,
       round(a - g, 2)::DOUBLE AS variance,
       round((100 * (a - g) / nullif(g, 0))::DECIMAL(38, 10), 1)::DOUBLE AS variance_pct,
       if(coalesce(higher_is_better, true), variance >= 0, variance <= 0) AS favourable, status,
       CASE status WHEN 'Above' THEN 'positive' WHEN 'Beat' THEN 'positive'
                   WHEN 'In-Line' THEN 'neutral' ELSE 'negative' END AS tone,
       analyst_note
FROM quarters
WHERE g IS NOT NULL AND a IS NOT NULL

WITH entries AS (
    SELECT company_id, fiscal_year, entry.*
    FROM (
        SELECT *, unnest(kpi_store) AS entry, generate_subscripts(kpi_store, 1) AS n FROM companies
    )
    WHERE entry.metric IS NOT NULL
    QUALIFY n = max(n) OVER (PARTITION BY company_id, entry.metric)
),
quarters AS (
    SELECT *, round(actual[p] - guidance[p], 2) AS variance
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS p FROM entries)
    WHERE variance IS NOT NULL
)
SELECT company_id, metric, unit, count(*) AS quarter_count,
       count(*) FILTER (WHERE if(coalesce(higher_is_better, true), variance >= 0, variance <= 0))
           AS favourable_count,
       round(avg(variance)::DECIMAL(38, 8), 1)::DOUBLE AS avg_variance,
       first('Q' || p ORDER BY variance DESC, p) AS best_quarter,
       first('Q' || p ORDER BY variance, p) AS worst_quarter
FROM quarters
GROUP BY ALL

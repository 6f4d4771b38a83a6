WITH counts AS (
    SELECT company_id, metric, count(*) AS total_quarters,
           count(*) FILTER (WHERE status IN ('Above', 'Beat', 'In-Line')) AS met_or_beat,
           count(*) FILTER (WHERE status = 'Below') AS missed,
           ((200 * met_or_beat + total_quarters) // (2 * total_quarters))::INT AS hit_rate_pct
    FROM variance_log
    WHERE company_id IS NOT NULL AND metric IS NOT NULL
    GROUP BY company_id, metric
)
SELECT *,
       row_number() OVER (PARTITION BY company_id ORDER BY hit_rate_pct DESC, metric)::INT AS place
FROM counts

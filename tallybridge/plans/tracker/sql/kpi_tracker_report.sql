SELECT company_id, metric, ticker, company_name, count(*) AS total_quarters,
       count(*) FILTER (WHERE status IN ('Above', 'Beat')) AS quarters_beat,
       count(*) FILTER (WHERE status = 'In-Line') AS quarters_inline,
       count(*) FILTER (WHERE status = 'Below') AS quarters_missed,
       ((200 * (quarters_beat + quarters_inline) + total_quarters) // (2 * total_quarters))::INT
           AS hit_rate_pct
FROM variance_log
LEFT JOIN companies USING (company_id)
WHERE company_id IS NOT NULL AND metric IS NOT NULL
GROUP BY company_id, metric, ticker, company_name

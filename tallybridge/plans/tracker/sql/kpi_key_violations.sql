WITH facts AS (
    SELECT 'guidance' AS table_name, guid_id AS row_id, company_id, quarter_id, metric FROM guidance
    UNION ALL SELECT 'actuals', actual_id, company_id, quarter_id, metric FROM actuals
    UNION ALL SELECT 'variance_log', log_id, company_id, quarter_id, metric FROM variance_log
)
SELECT table_name, row_id, 'duplicate_key' AS violation,
       count(*) OVER (PARTITION BY table_name, company_id, quarter_id, metric) AS key_rows
FROM facts
WHERE company_id IS NOT NULL AND quarter_id IS NOT NULL AND metric IS NOT NULL
QUALIFY key_rows > 1
UNION ALL
SELECT table_name, row_id, 'null_key', NULL FROM facts
WHERE company_id IS NULL OR quarter_id IS NULL OR metric IS NULL
UNION ALL
SELECT table_name, row_id, 'unknown_company', NULL FROM facts ANTI JOIN companies USING (company_id)
WHERE company_id IS NOT NULL
UNION ALL
SELECT table_name, row_id, 'unknown_quarter', NULL
FROM facts ANTI JOIN fiscal_quarters USING (quarter_id)
WHERE quarter_id IS NOT NULL

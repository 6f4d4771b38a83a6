WITH segments AS (SELECT DISTINCT * FROM segment_years)
SELECT company_id, fiscal_year, segment, s.subscribers::DOUBLE AS subscribers,
       100 * s.subscribers / nullif(sum(s.subscribers) OVER company_year, 0) AS share_pct,
       coalesce(s.subscribers = max(s.subscribers) OVER company_year, false) AS is_largest
FROM segments AS s
WINDOW company_year AS (PARTITION BY company_id, fiscal_year)

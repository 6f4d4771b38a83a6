WITH earning AS (
    SELECT *, min(fiscal_year) OVER company AS first_year,
           max(fiscal_year) OVER company AS last_year
    FROM (SELECT DISTINCT * FROM segment_years WHERE revenue IS NOT NULL)
    WINDOW company AS (PARTITION BY company_id)
),
ends AS (
    SELECT company_id, segment, first_year, last_year,
           max(revenue) FILTER (WHERE fiscal_year = first_year) AS r0,
           max(revenue) FILTER (WHERE fiscal_year = last_year) AS r1
    FROM earning WHERE fiscal_year IN (first_year, last_year) GROUP BY ALL
),
shares AS (
    SELECT company_id, segment, first_year, last_year,
           100 * coalesce(r0, 0) / nullif(sum(r0) OVER company, 0) AS first_share_pct,
           100 * coalesce(r1, 0) / nullif(sum(r1) OVER company, 0) AS last_share_pct,
           round((last_share_pct - first_share_pct)::DECIMAL(38, 11), 4)::DOUBLE AS shift_points,
           CASE WHEN r0 > 0 AND r1 >= 0 AND last_year > first_year THEN round(
               (100 * (pow(r1 / r0, 1 / (last_year - first_year)) - 1))::DECIMAL(38, 10), 1)::DOUBLE
           END AS cagr_pct
    FROM ends
    WINDOW company AS (PARTITION BY company_id)
)
SELECT *,
       CASE WHEN cagr_pct IS NOT NULL
            THEN rank() OVER (PARTITION BY company_id ORDER BY cagr_pct DESC NULLS LAST)
       END::INT AS cagr_rank
FROM shares

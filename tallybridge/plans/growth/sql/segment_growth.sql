WITH segments AS (SELECT DISTINCT * FROM segment_years)
SELECT s.company_id, s.segment, s.fiscal_year, (s.subscribers - p.subscribers)::DOUBLE AS net_adds,
       round((100 * net_adds / nullif(p.subscribers, 0))::DECIMAL(38, 10), 1)::DOUBLE
           AS subscriber_growth_pct,
       round((100 * (s.revenue - p.revenue) / nullif(p.revenue, 0))::DECIMAL(38, 10), 1)::DOUBLE
           AS revenue_growth_pct
FROM segments AS s
LEFT JOIN segments AS p
    ON p.company_id = s.company_id AND p.segment = s.segment AND p.fiscal_year = s.fiscal_year - 1
QUALIFY s.fiscal_year > min(s.fiscal_year) OVER (PARTITION BY s.company_id, s.segment)

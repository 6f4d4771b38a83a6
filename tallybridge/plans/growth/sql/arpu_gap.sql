WITH segments AS (SELECT DISTINCT * FROM segment_years)
SELECT company_id, fiscal_year, (max(arpu) FILTER (WHERE segment = 'Home'))::DOUBLE AS anchor_arpu,
       count(arpu) FILTER (WHERE segment <> 'Home') AS other_segments,
       round((anchor_arpu - avg(arpu) FILTER (WHERE segment <> 'Home'))::DECIMAL(38, 10), 2)::DOUBLE
           AS arpu_gap
FROM segments
GROUP BY company_id, fiscal_year

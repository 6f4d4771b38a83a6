WITH segments AS (SELECT DISTINCT * FROM segment_years),
anchored AS (
    SELECT company_id, fiscal_year, segment, s.arpu::DOUBLE AS arpu,
           (max(s.arpu) FILTER (WHERE segment = 'Home') OVER (PARTITION BY company_id, fiscal_year))
               ::DOUBLE AS anchor_arpu
    FROM segments AS s
)
SELECT *, round((anchor_arpu / nullif(arpu, 0))::DECIMAL(38, 10), 1)::DOUBLE AS multiple
FROM anchored
WHERE segment <> 'Home'

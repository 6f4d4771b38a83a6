WITH usable AS (SELECT DISTINCT * FROM segment_years WHERE subscribers > 0 AND arpu IS NOT NULL),
weighted AS (
    SELECT s.company_id, s.fiscal_year, p.arpu AS a0, s.arpu AS a1,
           p.subscribers / sum(p.subscribers) OVER company_year AS w0,
           s.subscribers / sum(s.subscribers) OVER company_year AS w1
    FROM usable AS s
    JOIN usable AS p
        ON p.company_id = s.company_id AND p.segment = s.segment
        AND p.fiscal_year = s.fiscal_year - 1
    WINDOW company_year AS (PARTITION BY s.company_id, s.fiscal_year)
)
SELECT company_id, fiscal_year, count(*) AS segments,
       round(sum(w0 * a0)::DECIMAL(38, 12), 6)::DOUBLE AS prior_arpu,
       round(sum(w1 * a1)::DECIMAL(38, 12), 6)::DOUBLE AS blended_arpu,
       round(sum(w0 * (a1 - a0))::DECIMAL(38, 12), 6)::DOUBLE AS price_effect,
       round(sum((w1 - w0) * a0)::DECIMAL(38, 12), 6)::DOUBLE AS mix_effect,
       round(sum((w1 - w0) * (a1 - a0))::DECIMAL(38, 12), 6)::DOUBLE AS interaction_effect
FROM weighted
GROUP BY ALL

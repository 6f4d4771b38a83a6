SELECT company_id, segment,
       (max(arpu) FILTER (WHERE fiscal_year = 2020))::DOUBLE AS fy2020,
       (max(arpu) FILTER (WHERE fiscal_year = 2021))::DOUBLE AS fy2021,
       (max(arpu) FILTER (WHERE fiscal_year = 2022))::DOUBLE AS fy2022,
       (max(arpu) FILTER (WHERE fiscal_year = 2023))::DOUBLE AS fy2023,
       (max(arpu) FILTER (WHERE fiscal_year = 2024))::DOUBLE AS fy2024,
       round(fy2024 - fy2020, 2) AS arpu_change,
       CASE arpu_change >= 0 WHEN true THEN 'positive' WHEN false THEN 'negative' END AS direction
FROM segment_years
WHERE fiscal_year BETWEEN 2020 AND 2024
GROUP BY company_id, segment

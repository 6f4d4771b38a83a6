SELECT network_id, date_trunc('week', reported_at)::DATE AS submission_week, count(*) AS reports,
       count(*) FILTER (WHERE age >= 14) AS late_reports,
       count(*) FILTER (WHERE week_start IS NULL) AS undated_reports, max(age)::INT AS max_age_days
FROM (SELECT DISTINCT *, reported_at::DATE - week_start AS age FROM unit_weekly)
GROUP BY ALL

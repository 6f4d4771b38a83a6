WITH unit_weeks AS (
    SELECT network_id, unit_id, week_num, count(DISTINCT report_id) AS reports,
           first(coalesce(actual_cost, 0) ORDER BY reported_at, report_id) AS earliest,
           last(coalesce(actual_cost, 0) ORDER BY reported_at, report_id) AS latest
    FROM unit_weekly GROUP BY ALL
)
SELECT network_id, week_num, count(*) AS units,
       count(*) FILTER (WHERE reports > 1) AS corrected_units,
       sum(earliest)::DOUBLE AS first_cost, sum(latest)::DOUBLE AS final_cost,
       sum(latest - earliest)::DOUBLE AS restatement,
       sum(abs(latest - earliest))::DOUBLE AS gross_restatement
FROM unit_weeks
GROUP BY ALL

SELECT network_id, region, week_num,
       round(avg(actual_rate)::DECIMAL(38, 12), 4)::DOUBLE AS avg_actual_rate,
       round(avg(plan_rate)::DECIMAL(38, 12), 4)::DOUBLE AS avg_plan_rate
FROM unit_weekly
GROUP BY ALL

SELECT network_id, unit_id, region, min(week_num) AS first_inactive_week,
       max(week_num) AS last_active_week, sum(plan_cost)::DOUBLE AS lost_plan_cost_opportunity
FROM unit_weekly
WHERE NOT active_flag
GROUP BY ALL

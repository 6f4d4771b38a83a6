WITH weeks AS (
    SELECT network_id, week_num, week_start, sum(plan_cost) AS plan, sum(actual_cost) AS actual
    FROM unit_weekly GROUP BY ALL
)
SELECT network_id, week_num, week_start, plan::DOUBLE AS plan_cost, actual::DOUBLE AS actual_cost,
       (actual - plan)::DOUBLE AS cost_variance,
       round((100 * (actual - plan) / nullif(plan, 0))::DECIMAL(38, 10), 2)::DOUBLE AS variance_pct
FROM weeks

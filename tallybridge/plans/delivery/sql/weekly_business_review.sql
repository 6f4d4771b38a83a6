WITH latest AS (
    SELECT * FROM unit_weekly
    QUALIFY row_number() OVER (
        PARTITION BY network_id, unit_id, week_num ORDER BY reported_at DESC, report_id DESC) = 1
),
marked AS (
    SELECT latest.*, onboard_week,
           sum(actual_cost) OVER week > sum(plan_cost) OVER week AS week_over_plan
    FROM latest LEFT JOIN unit_roster USING (unit_id)
    WINDOW week AS (PARTITION BY latest.network_id, week_num)
)
SELECT network_id, count(DISTINCT unit_id) AS units,
       count(DISTINCT unit_id) FILTER (WHERE onboard_week > 0) AS new_units,
       count(DISTINCT unit_id) FILTER (WHERE NOT active_flag) AS churned_units,
       max(week_num) AS last_week,
       sum(m.plan_cost)::DOUBLE AS plan_cost, sum(m.actual_cost)::DOUBLE AS actual_cost,
       (sum(m.actual_cost) - sum(m.plan_cost))::DOUBLE AS cost_variance,
       round((100 * cost_variance / nullif(sum(m.plan_cost), 0))::DECIMAL(38, 10), 1)::DOUBLE
           AS variance_pct,
       sum((actual_volume - plan_volume) * plan_rate)::DOUBLE AS volume_effect,
       sum((actual_rate - plan_rate) * plan_volume)::DOUBLE AS rate_effect,
       sum((actual_volume - plan_volume) * (actual_rate - plan_rate))::DOUBLE AS interaction_effect,
       count(DISTINCT week_num) FILTER (WHERE week_over_plan) AS weeks_over_plan
FROM marked AS m
GROUP BY network_id

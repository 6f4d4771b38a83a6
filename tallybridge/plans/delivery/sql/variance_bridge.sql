WITH weeks AS (
    SELECT network_id, week_num, week_start,
           sum((actual_volume - plan_volume) * plan_rate) AS volume,
           sum((actual_rate - plan_rate) * plan_volume) AS rate,
           sum((actual_volume - plan_volume) * (actual_rate - plan_rate)) AS interaction,
           sum(actual_cost) - sum(plan_cost) AS total
    FROM unit_weekly GROUP BY ALL
)
SELECT network_id, week_num, week_start, volume::DOUBLE AS volume_effect,
       rate::DOUBLE AS rate_effect, interaction::DOUBLE AS interaction_effect,
       total::DOUBLE AS total_variance, (total - volume - rate - interaction)::DOUBLE AS residual
FROM weeks

WITH latest AS (
    SELECT * FROM unit_weekly
    QUALIFY row_number() OVER (
        PARTITION BY network_id, unit_id, week_num ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT network_id, week_num, count(*) AS units,
       coalesce(sum(l.plan_cost), 0)::DOUBLE AS plan_cost,
       coalesce(sum(l.actual_cost), 0)::DOUBLE AS actual_cost,
       (coalesce(sum(l.actual_cost), 0) - coalesce(sum(l.plan_cost), 0))::DOUBLE AS total_variance,
       coalesce(sum((actual_volume - plan_volume) * plan_rate), 0)::DOUBLE AS volume_effect,
       coalesce(sum((actual_rate - plan_rate) * plan_volume), 0)::DOUBLE AS rate_effect,
       coalesce(sum((actual_volume - plan_volume) * (actual_rate - plan_rate)), 0)::DOUBLE
           AS interaction_effect
FROM latest AS l
GROUP BY network_id, week_num

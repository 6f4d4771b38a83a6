WITH latest AS (
    SELECT * FROM unit_weekly
    QUALIFY row_number() OVER (
        PARTITION BY network_id, unit_id, week_num ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT w.network_id,
       CASE WHEN NOT active_flag THEN 'churn'
            WHEN r.unit_id IS NULL THEN 'unknown_unit'
            WHEN plan_volume > daily_capacity * 6.5 * 1.15 THEN 'capacity'
            WHEN onboard_week > 0 AND week_num - onboard_week <= 4 THEN 'ramp'
            ELSE 'demand' END AS cause,
       count(*) AS unit_weeks, count(DISTINCT w.unit_id) AS units,
       sum(actual_volume - plan_volume)::DOUBLE AS volume_variance,
       sum((actual_volume - plan_volume) * plan_rate)::DOUBLE AS volume_effect
FROM latest AS w
LEFT JOIN unit_roster AS r ON r.unit_id = w.unit_id
WHERE plan_volume IS NOT NULL AND actual_volume IS NOT NULL AND plan_rate IS NOT NULL
GROUP BY ALL

WITH latest AS (
    SELECT * FROM unit_weekly
    QUALIFY row_number() OVER (
        PARTITION BY network_id, unit_id, week_num ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT onboard_week, week_num - onboard_week AS weeks_since_onboard, count(*) AS unit_weeks,
       count(*) FILTER (WHERE actual_volume >= plan_volume) AS at_plan,
       100 * sum(actual_volume) / sum(plan_volume) AS pct_of_plan,
       median(100 * actual_volume / plan_volume) AS median_pct
FROM latest
JOIN unit_roster USING (unit_id)
WHERE plan_volume > 0 AND actual_volume IS NOT NULL AND onboard_week > 0 AND onboard_week < week_num
GROUP BY ALL

SELECT unit_weekly.network_id, unit_id, onboard_week, week_num,
       week_num - onboard_week AS weeks_since_onboard,
       actual_volume::DOUBLE AS actual_volume, plan_volume::DOUBLE AS plan_volume,
       round((100 * actual_volume / nullif(plan_volume, 0))::DECIMAL(38, 10), 1)::DOUBLE
           AS pct_of_plan
FROM unit_weekly
JOIN unit_roster USING (unit_id)
WHERE onboard_week > 0

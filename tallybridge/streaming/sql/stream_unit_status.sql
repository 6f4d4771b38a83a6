SELECT network_id, unit_id, week_num AS last_week, region, active_flag,
       (actual_cost - plan_cost)::DOUBLE AS cost_variance,
       min(week_num) FILTER (WHERE NOT active_flag) OVER (PARTITION BY network_id, unit_id)
           AS first_inactive_week,
       (first_inactive_week IS NOT NULL)::BIGINT AS alerts
FROM unit_weekly
QUALIFY row_number() OVER (
    PARTITION BY network_id, unit_id ORDER BY week_num DESC, reported_at DESC, report_id DESC) = 1

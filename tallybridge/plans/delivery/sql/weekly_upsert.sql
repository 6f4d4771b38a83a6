SELECT *, min(reported_at) OVER (PARTITION BY network_id, unit_id, week_num) AS first_reported_at
FROM unit_weekly
QUALIFY row_number() OVER (
    PARTITION BY network_id, unit_id, week_num ORDER BY reported_at DESC, report_id DESC) = 1

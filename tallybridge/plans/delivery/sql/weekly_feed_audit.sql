WITH latest AS (
    SELECT * FROM unit_weekly
    QUALIFY row_number() OVER (
        PARTITION BY network_id, unit_id, week_num ORDER BY reported_at DESC, report_id DESC) = 1
),
counted AS (
    SELECT network_id, unit_id, unit_id IN (SELECT unit_id FROM unit_roster) AS in_roster,
           count(DISTINCT week_num) AS weeks_reported,
           count(*) - count(DISTINCT report_id) AS repeats,
           count(DISTINCT report_id) - count(DISTINCT week_num) AS corrections,
           max(week_num) - min(week_num) + 1 - count(DISTINCT week_num) AS missing_weeks
    FROM unit_weekly GROUP BY network_id, unit_id
),
judged AS (
    SELECT network_id, unit_id,
           count(*) FILTER (WHERE week_start IS DISTINCT FROM
               DATE '2025-01-06' + 7 * (week_num - 1)) AS bad_dates,
           count(*) FILTER (WHERE abs(actual_cost - actual_volume * actual_rate)
               > 0.05 * abs(actual_rate) + 0.00005 * abs(actual_volume) + 0.01) AS cost_mismatches,
           count(*) FILTER (WHERE active_flag AND has_left) AS reactivated_weeks
    FROM (
        SELECT *, bool_or(NOT active_flag) OVER (PARTITION BY network_id, unit_id ORDER BY week_num)
                      AS has_left
        FROM latest
    )
    GROUP BY ALL
)
SELECT * FROM counted JOIN judged USING (network_id, unit_id)

WITH latest AS (
    SELECT * FROM unit_weekly
    QUALIFY row_number() OVER (
        PARTITION BY network_id, unit_id, week_num ORDER BY reported_at DESC, report_id DESC) = 1
),
kept AS (
    SELECT *, actual_rate - plan_rate AS gap FROM latest WHERE active_flag AND gap IS NOT NULL
),
regions AS (
    SELECT network_id, region, count(*) AS observations, regr_slope(gap, week_num) AS own
    FROM kept GROUP BY ALL HAVING count(DISTINCT week_num) > 1
),
networks AS (SELECT network_id, regr_slope(gap, week_num) AS overall FROM kept GROUP BY ALL),
drifts AS (
    SELECT network_id, region, observations,
           round(own::DECIMAL(38, 14), 8)::DOUBLE AS weekly_drift,
           round(overall::DECIMAL(38, 14), 8)::DOUBLE AS network_drift
    FROM regions JOIN networks USING (network_id)
)
SELECT *, rank() OVER (PARTITION BY network_id ORDER BY weekly_drift DESC)::INT AS drift_rank
FROM drifts

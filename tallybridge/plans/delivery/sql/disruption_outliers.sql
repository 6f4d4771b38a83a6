WITH latest AS (
    SELECT * FROM unit_weekly
    QUALIFY row_number() OVER (
        PARTITION BY network_id, unit_id, week_num ORDER BY reported_at DESC, report_id DESC) = 1
),
kept AS (
    SELECT network_id, unit_id, week_num, actual_volume / plan_volume AS attainment,
           median(attainment) OVER (PARTITION BY network_id, unit_id) AS typical
    FROM latest
    WHERE active_flag AND plan_volume > 0 AND actual_volume IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY network_id, unit_id) >= 8
),
spreads AS (
    SELECT *, median(abs(attainment - typical)) OVER (PARTITION BY network_id, unit_id) AS spread
    FROM kept
)
SELECT * EXCLUDE (spread), (attainment - typical) / (1.4826 * spread) AS score
FROM spreads
WHERE spread >= 1e-9 AND abs(score) > 3.5

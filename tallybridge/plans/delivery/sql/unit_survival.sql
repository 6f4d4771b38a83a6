WITH units AS (
    SELECT w.network_id, unit_id, coalesce(bool_or(NOT active_flag), false) AS gone,
           coalesce(min(week_num) FILTER (WHERE NOT active_flag), max(week_num)) - onboard_week
               AS tenure
    FROM unit_weekly AS w JOIN unit_roster USING (unit_id)
    WHERE week_num > onboard_week
    GROUP BY w.network_id, unit_id, onboard_week
),
exits AS (
    SELECT network_id, tenure,
           (sum(count(*)) OVER (PARTITION BY network_id ORDER BY tenure DESC))::BIGINT AS at_risk,
           count(*) FILTER (WHERE gone) AS churned, count(*) FILTER (WHERE NOT gone) AS censored
    FROM units GROUP BY network_id, tenure
)
SELECT *, churned / at_risk AS hazard,
       product(1 - churned / at_risk) OVER (PARTITION BY network_id ORDER BY tenure) AS survival
FROM exits

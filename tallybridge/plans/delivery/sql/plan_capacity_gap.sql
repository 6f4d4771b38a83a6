WITH weeks AS (
    SELECT *, unnest(range(1, 27))::INT AS week_num
    FROM (
        SELECT *, unnest([140, 280, 420]) AS growth_bps FROM unit_roster WHERE daily_capacity >= 0
    )
),
planned AS (
    SELECT *, daily_capacity * 6.5 * 1.15 AS most,
           daily_capacity * 6.5 * 0.55 * pow(1 + growth_bps / 10000, week_num - onboard_week)
               AS volume
    FROM weeks WHERE week_num > onboard_week
)
SELECT network_id, growth_bps, week_num, count(*) AS units,
       count(*) FILTER (WHERE volume > most) AS capped_units, sum(volume) AS plan_volume,
       sum(greatest(volume - most, 0)) AS excess_volume, 2.85 * excess_volume AS excess_cost
FROM planned
GROUP BY network_id, growth_bps, week_num

WITH outlook AS (
    SELECT unit_id, entry.*
    FROM (SELECT *, unnest(outlook) AS entry, generate_subscripts(outlook, 1) AS n FROM unit_roster)
    QUALIFY n = max(n) OVER (PARTITION BY unit_id, entry.week_num)
),
planned AS (
    SELECT network_id, unit_id, region, week_num, demand_shock, rate_shock,
           6.5 * daily_capacity::DOUBLE AS full_volume,
           0.55 * full_volume * pow(1.028, week_num - onboard_week) AS pv,
           NOT bool_or(coalesce(churn_signal, false) AND week_num > onboard_week + 5)
               OVER (PARTITION BY unit_id ORDER BY week_num) AS active_flag
    FROM (SELECT *, unnest(range(1, 27))::INT AS week_num FROM unit_roster)
    LEFT JOIN outlook USING (unit_id, week_num)
    WHERE week_num > onboard_week AND daily_capacity IS NOT NULL
),
projected AS (
    SELECT *,
           if(active_flag,
              greatest(least(pv * (1 + coalesce(demand_shock, 0)), 1.15 * full_volume), 0),
              0) AS av,
           if(active_flag,
              2.85 * (1 + coalesce(rate_shock, 0) + 0.0009 * (week_num - 1)), 2.85) AS ar
    FROM planned
)
SELECT network_id, week_num, sum(2.85 * pv) AS plan_cost, sum(av * ar) AS projected_cost,
       sum((av - pv) * 2.85) AS volume_effect, sum((ar - 2.85) * pv) AS rate_effect,
       sum((av - pv) * (ar - 2.85)) AS interaction_effect
FROM projected
GROUP BY ALL

WITH totals AS (
    SELECT network_id, coalesce(sum(plan_cost), 0)::DECIMAL(38, 5) AS plan,
           coalesce(sum(actual_cost), 0)::DECIMAL(38, 5) AS actual,
           coalesce(sum((actual_volume - plan_volume) * plan_rate), 0) AS volume,
           coalesce(sum((actual_rate - plan_rate) * plan_volume), 0) AS rate,
           coalesce(sum((actual_volume - plan_volume) * (actual_rate - plan_rate)), 0) AS mixed
    FROM unit_weekly GROUP BY ALL
),
steps AS (
    SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS step_num,
           unnest(['plan', 'volume', 'rate', 'interaction', 'residual', 'actual']) AS step,
           unnest([plan, volume, rate, mixed, actual - plan - volume - rate - mixed, actual])
               AS size
    FROM totals
)
SELECT network_id, step_num, step, size::DOUBLE AS amount,
       if(step_num = 6, size, sum(size) OVER (PARTITION BY network_id ORDER BY step_num))::DOUBLE
           AS running_level,
       round((100 * (actual - plan) / nullif(plan, 0))::DECIMAL(38, 10), 1)::DOUBLE AS variance_pct
FROM steps

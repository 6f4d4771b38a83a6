WITH weeks AS (
    SELECT network_id, week_num,
           coalesce(sum(actual_cost), 0) - coalesce(sum(plan_cost), 0) AS total,
           [sum((actual_volume - plan_volume) * plan_rate),
            sum((actual_rate - plan_rate) * plan_volume),
            sum((actual_volume - plan_volume) * (actual_rate - plan_rate))] AS amounts
    FROM unit_weekly GROUP BY ALL
),
effects AS (
    SELECT *, unnest([1, 2, 3]) AS n, unnest(['volume', 'rate', 'interaction']) AS effect,
           unnest(amounts) AS amount
    FROM weeks
),
ranked AS (
    SELECT network_id, week_num, total,
           list({'effect': effect, 'amount': amount} ORDER BY abs(amount) DESC, n)
               FILTER (WHERE amount <> 0) AS by_size
    FROM effects GROUP BY ALL
),
picked AS (
    SELECT *, by_size[1] AS main,
           [e FOR e IN by_size IF sign(e.amount) <> sign(by_size[1].amount)][1] AS opposed
    FROM ranked
)
SELECT network_id, week_num, total::DOUBLE AS total_variance, total <= 0 AS favourable,
       main.effect AS main_driver, coalesce(main.amount, 0)::DOUBLE AS main_effect,
       opposed.effect AS offset_by, opposed.amount::DOUBLE AS offset_effect
FROM picked

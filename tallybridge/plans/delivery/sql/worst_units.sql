WITH recent AS (
    SELECT * FROM unit_weekly QUALIFY week_num > max(week_num) OVER (PARTITION BY network_id) - 4
),
units AS (
    SELECT network_id, unit_id, region,
           (sum(actual_cost) - sum(plan_cost))::DOUBLE AS cost_variance,
           (sum(actual_volume) - sum(plan_volume))::DOUBLE AS volume_variance,
           round(avg(actual_rate - plan_rate)::DECIMAL(38, 12), 4)::DOUBLE AS avg_rate_variance
    FROM recent GROUP BY ALL
)
SELECT network_id,
       row_number() OVER (
           PARTITION BY network_id
           ORDER BY cost_variance DESC NULLS LAST, unit_id, region NULLS LAST)::INT AS place,
       unit_id, region, cost_variance, volume_variance, avg_rate_variance
FROM units
QUALIFY place <= 10

SELECT CASE grouping(network_id, region, unit_id)
           WHEN 0 THEN 'unit' WHEN 1 THEN 'region' WHEN 3 THEN 'network' ELSE 'all' END AS scope,
       network_id, region, unit_id,
       coalesce(sum(plan_cost), 0)::DOUBLE AS plan_cost,
       coalesce(sum(actual_cost), 0)::DOUBLE AS actual_cost,
       coalesce(sum((actual_volume - plan_volume) * plan_rate), 0)::DOUBLE AS volume_effect,
       coalesce(sum((actual_rate - plan_rate) * plan_volume), 0)::DOUBLE AS rate_effect,
       coalesce(sum((actual_volume - plan_volume) * (actual_rate - plan_rate)), 0)::DOUBLE
           AS interaction_effect
FROM unit_weekly
GROUP BY ROLLUP (network_id, region, unit_id)

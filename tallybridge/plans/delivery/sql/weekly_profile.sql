SELECT if(grouping(network_id) = 1, 'all', 'network') AS scope, network_id, count(*) AS row_count,
       count(DISTINCT unit_id) AS units, max(week_num) AS last_week
FROM unit_weekly
GROUP BY ROLLUP (network_id)

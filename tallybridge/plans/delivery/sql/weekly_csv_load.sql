SELECT DISTINCT *,
       CASE WHEN unit_id NOT IN (SELECT unit_id FROM unit_roster) THEN 'unknown_unit'
            WHEN week_start IS NULL OR active_flag IS NULL
                OR plan_volume IS NULL OR plan_rate IS NULL OR plan_cost IS NULL
                OR actual_volume IS NULL OR actual_rate IS NULL OR actual_cost IS NULL
                THEN 'incomplete'
            ELSE 'loaded' END AS verdict
FROM unit_weekly

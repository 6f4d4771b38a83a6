WITH sized AS (
    SELECT *, size_mw::DECIMAL(20, 4) * cost_per_mw AS capex, capex * yield_on_cost AS stable
    FROM projects
    WHERE size_mw > 0 AND cost_per_mw > 0 AND yield_on_cost > 0 AND hold_years > 0
),
limits AS (
    SELECT project_id, (capex * loan_to_cost)::DOUBLE AS cost_limit,
           (5.5 * stable)::DOUBLE AS leverage_limit,
           CASE WHEN debt_rate > 0 THEN stable
               * list_min([coalesce(ramp[t], 1) FOR t IN range(1, hold_years + 1)])
                   / (1.5 * debt_rate)
           END AS cover_limit,
           least(cost_limit, leverage_limit, cover_limit) AS debt_capacity
    FROM sized
)
SELECT *,
       CASE WHEN cost_limit - debt_capacity <= 1e-13 * abs(debt_capacity) THEN 'cost'
            WHEN leverage_limit - debt_capacity <= 1e-13 * abs(debt_capacity) THEN 'leverage'
            ELSE 'cover' END AS binding_limit
FROM limits

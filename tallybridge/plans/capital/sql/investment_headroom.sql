WITH sized AS (
    SELECT *, size_mw::DECIMAL(20, 4) * cost_per_mw AS capex, capex * yield_on_cost AS stable
    FROM projects
    WHERE size_mw > 0 AND cost_per_mw > 0 AND yield_on_cost > 0 AND hold_years > 0
        AND exit_cap_rate > 0
),
worth AS (
    SELECT *, CASE WHEN discount_rate > -1 THEN 1 + discount_rate END AS growth,
           list_sum([coalesce(ramp[t], 1) / pow(growth, t) FOR t IN range(1, hold_years + 1)])
               * yield_on_cost AS income,
           yield_on_cost / exit_cap_rate / pow(growth, hold_years) AS sale
    FROM sized
)
SELECT project_id,
       CASE WHEN income + sale > 0 THEN yield_on_cost / (income + sale) END AS break_even_yield,
       10000 * (yield_on_cost - break_even_yield) AS yield_headroom_bps,
       CASE WHEN income < 1 THEN exit_cap_rate * sale / (1 - income) END AS break_even_exit_cap,
       10000 * (break_even_exit_cap - exit_cap_rate) AS exit_cap_headroom_bps
FROM worth

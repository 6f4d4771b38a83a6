WITH RECURSIVE sized AS (
    SELECT *, size_mw::DECIMAL(20, 4) * cost_per_mw AS capex, capex * yield_on_cost AS stable
    FROM projects
    WHERE size_mw > 0 AND cost_per_mw > 0 AND yield_on_cost > 0 AND hold_years > 0
        AND exit_cap_rate > 0
),
cases AS (
    SELECT *, (project_id, driver, shift_bps) AS id,
           yield_on_cost + if(driver = 'yield_on_cost', shift_bps * 0.0001, 0) AS moved_yield,
           exit_cap_rate + if(driver = 'exit_cap_rate', shift_bps * 0.0001, 0) AS moved_cap,
           if(driver = 'yield_on_cost', moved_yield, moved_cap)::DOUBLE AS driver_value
    FROM (
        SELECT *, unnest([-2, -1, 0, 1, 2]) * if(driver = 'yield_on_cost', 100, 50) AS shift_bps
        FROM (SELECT *, unnest(['yield_on_cost', 'exit_cap_rate']) AS driver FROM sized)
    )
),
yearly AS (
    SELECT id, t,
           if(t = 0, -capex, capex * moved_yield
               * (coalesce(ramp[t], 1) + if(t = hold_years, 1 / moved_cap, 0))) AS flow
    FROM (SELECT *, unnest(range(0, hold_years + 1)) AS t FROM cases WHERE driver_value > 0)
),
series AS (
    SELECT id, list({'t': t, 'flow': flow::DOUBLE} ORDER BY t) AS flows,
           count(*) FILTER (WHERE turns) AS sign_changes
    FROM (
        SELECT *, sign(flow) <> lag(sign(flow)) OVER (PARTITION BY id ORDER BY t) AS turns
        FROM yearly WHERE flow <> 0
    )
    GROUP BY id
),
bisection AS (
    SELECT *, sign(list_sum([f.flow / pow(0.01, f.t) FOR f IN flows])) AS low_sign,
           -0.99::DOUBLE AS low, 10.99::DOUBLE / 2 AS step
    FROM series
    WHERE low_sign * sign(list_sum([f.flow / pow(11, f.t) FOR f IN flows])) < 0
    UNION ALL
    SELECT * REPLACE (
        low + if(sign(list_sum([f.flow / pow(1 + low + step, f.t) FOR f IN flows])) = low_sign,
                 step, 0) AS low,
        step / 2 AS step)
    FROM bisection WHERE step > 1e-15
),
-- A rate that falls on one of the two limits does not lie between them.
solved AS (
    SELECT id, low AS irr FROM bisection
    WHERE step <= 1e-15 AND sign_changes = 1 AND low BETWEEN -0.99 + 1e-14 AND 10 - 1e-12
)
SELECT project_id, driver, shift_bps, driver_value, irr FROM cases LEFT JOIN solved USING (id)

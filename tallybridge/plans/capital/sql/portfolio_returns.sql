WITH RECURSIVE sized AS (
    SELECT *, size_mw::DECIMAL(20, 4) * cost_per_mw AS capex, capex * yield_on_cost AS stable
    FROM projects
    WHERE size_mw > 0 AND cost_per_mw > 0 AND yield_on_cost > 0 AND hold_years > 0
        AND exit_cap_rate > 0
),
yearly AS (
    SELECT portfolio_id AS id, t, count(*) AS held,
           sum(if(t = 0, -capex, stable * coalesce(ramp[t], 1.0)))::DOUBLE AS earned,
           sum(if(t = hold_years, stable / exit_cap_rate, 0)) AS sold,
           if(abs(earned + sold) <= sold * 1e-13, 0, earned + sold) AS flow
    FROM (SELECT *, unnest(range(0, hold_years + 1)) AS t FROM sized)
    WHERE portfolio_id IS NOT NULL
    GROUP BY ALL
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
SELECT id AS portfolio_id, max(held) AS project_count,
       -sum(flow) FILTER (WHERE t = 0) AS total_capex,
       sum(flow) FILTER (WHERE t > 0) / total_capex AS cash_multiple, irr AS pooled_irr
FROM yearly
LEFT JOIN solved USING (id)
GROUP BY id, irr

WITH sized AS (
    SELECT *, size_mw::DECIMAL(20, 4) * cost_per_mw AS capex, capex * yield_on_cost AS stable
    FROM projects
    WHERE size_mw > 0 AND cost_per_mw > 0 AND yield_on_cost > 0 AND hold_years > 0
),
years AS (
    SELECT project_id, year_num, (stable * coalesce(ramp[year_num], 1))::DOUBLE AS noi,
           (capex * loan_to_cost)::DOUBLE AS debt,
           (capex * loan_to_cost * debt_rate)::DOUBLE AS interest,
           CASE WHEN year_num < hold_years AND interest > 0
                THEN round((noi / interest)::DECIMAL(38, 10), 2)::DOUBLE END AS dscr
    FROM (SELECT *, unnest(range(1, hold_years + 1))::INT AS year_num FROM sized)
)
SELECT *, min(dscr) OVER (PARTITION BY project_id) AS min_dscr FROM years

WITH sized AS (
    SELECT *, size_mw::DECIMAL(20, 4) * cost_per_mw AS capex, capex * yield_on_cost AS stable
    FROM projects
    WHERE size_mw > 0 AND cost_per_mw > 0 AND yield_on_cost > 0 AND hold_years > 0
        AND exit_cap_rate > 0
)
SELECT project_id, year_num, if(year_num = 0, -capex, 0)::DOUBLE AS outlay,
       if(year_num = 0, 0, stable * coalesce(ramp[year_num], 1))::DOUBLE AS noi,
       if(year_num = hold_years, stable / exit_cap_rate, 0) AS sale,
       outlay + noi + sale AS cash_flow
FROM (SELECT *, unnest(range(0, hold_years + 1))::INT AS year_num FROM sized)

WITH lines AS (
    SELECT company_id, fiscal_year, unnest([1, 2, 3, 4, 5, 6]) AS line_num,
           unnest(['revenue', 'content_cost', 'marketing_cost', 'other_cost', 'operating_income',
                   'net_income']) AS line_item,
           unnest([revenue, content_cost, marketing_cost,
                   revenue::DECIMAL(24, 2) - content_cost - marketing_cost - operating_income,
                   operating_income, net_income]) AS actual
    FROM (SELECT DISTINCT * FROM financials)
),
compared AS (
    SELECT now.*, scenario, before.actual AS earlier, before.actual * factor AS planned,
           now.actual - planned AS over_plan, now.actual - earlier AS over_prior
    FROM lines AS now
    LEFT JOIN lines AS before
        ON (before.company_id, before.line_num, before.fiscal_year + 1)
            = (now.company_id, now.line_num, now.fiscal_year)
    CROSS JOIN (VALUES ('bull', 1.15), ('base', 1.08), ('bear', 0.98)) AS cases(scenario, factor)
)
SELECT company_id, fiscal_year, scenario, line_num, line_item, actual::DOUBLE AS actual,
       planned::DOUBLE AS budget, earlier::DOUBLE AS prior_actual,
       over_plan::DOUBLE AS budget_variance,
       100 * over_plan / nullif(abs(planned), 0) AS budget_pct,
       over_prior::DOUBLE AS prior_variance,
       100 * over_prior / nullif(abs(earlier), 0) AS prior_pct,
       if(line_num BETWEEN 2 AND 4, over_plan <= 0, over_plan >= 0) AS favourable,
       coalesce(20 * abs(over_plan) > nullif(abs(planned), 0), false) AS budget_alert,
       coalesce(20 * abs(over_prior) > nullif(abs(earlier), 0), false) AS prior_alert
FROM compared

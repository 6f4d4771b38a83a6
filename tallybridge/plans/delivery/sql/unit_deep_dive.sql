WITH latest AS (
    SELECT * FROM unit_weekly
    QUALIFY row_number() OVER (
        PARTITION BY network_id, unit_id, week_num ORDER BY reported_at DESC, report_id DESC) = 1
),
recent AS (
    SELECT * FROM latest QUALIFY week_num > max(week_num) OVER (PARTITION BY network_id) - 4
),
units AS (
    SELECT network_id, unit_id, region, count(*) AS weeks, min(week_num) AS first_week,
           sum(plan_cost) AS plan, sum(actual_cost - plan_cost) AS overrun,
           max(actual_cost - plan_cost) AS worst,
           sum((actual_volume - plan_volume) * plan_rate) AS volume,
           sum((actual_rate - plan_rate) * plan_volume) AS rate
    FROM recent
    WHERE plan_volume IS NOT NULL AND plan_rate IS NOT NULL AND plan_cost IS NOT NULL
        AND actual_volume IS NOT NULL AND actual_rate IS NOT NULL AND actual_cost IS NOT NULL
    GROUP BY ALL
),
placed AS (
    SELECT *,
           plan * ((sum(rate) OVER peers - rate) / nullif(sum(plan) OVER peers - plan, 0))
               AS shared,
           row_number() OVER (
               PARTITION BY network_id ORDER BY overrun DESC, unit_id, region NULLS LAST
           )::INT AS place
    FROM units
    WINDOW peers AS (PARTITION BY network_id, region)
)
SELECT p.network_id, place, unit_id, p.region, overrun::DOUBLE AS cost_variance,
       volume::DOUBLE AS volume_effect, rate::DOUBLE AS rate_effect, shared AS regional_rate_effect,
       CASE WHEN onboard_week > 0 AND first_week - onboard_week <= 4 THEN 'onboarding'
            WHEN weeks > 1 AND worst >= 0.75 * overrun THEN 'one_off'
            WHEN volume >= rate THEN 'volume'
            WHEN shared >= rate / 2 THEN 'regional_rates'
            ELSE 'own_rates' END AS cause
FROM placed AS p
LEFT JOIN unit_roster USING (unit_id)
WHERE place <= 5 AND overrun > 0

WITH bookings AS (
    SELECT DISTINCT *, translate(
        regexp_replace(invoice_no, '[ -]', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS invoice
    FROM intercompany_bookings
    WHERE seller_id <> buyer_id AND side IN ('sale', 'purchase')
        AND currency IS NOT NULL AND amount IS NOT NULL
),
invoices AS (
    SELECT group_id, min(month_start) AS month_start, currency,
           CASE WHEN count(DISTINCT side) = 1 THEN 'one_sided'
                WHEN abs(sum(if(side = 'sale', amount, -amount))) > 0.005 THEN 'disputed'
                ELSE 'matched' END AS kind,
           sum(amount) FILTER (WHERE side = 'sale') AS amount
    FROM bookings
    WHERE invoice <> ''
    GROUP BY group_id, seller_id, buyer_id, currency, invoice
),
priced AS (
    SELECT group_id, month_start, scenario, kind,
           amount::DECIMAL(24, 3) * if(currency = 'USD', 1.0, rate) AS usd
    FROM (
        FROM invoices
        UNION ALL
        SELECT group_id, month_start, currency, 'posting', gmv FROM entity_gmv
    )
    CROSS JOIN (SELECT DISTINCT scenario FROM fx_rates)
    LEFT JOIN fx_rates USING (scenario, currency, month_start)
),
totals AS (
    SELECT group_id, month_start, scenario,
           count(*) FILTER (WHERE kind = 'matched') AS matched,
           count(*) FILTER (WHERE kind = 'disputed') AS disputed,
           count(*) FILTER (WHERE kind = 'one_sided') AS one_sided,
           count(*) FILTER (WHERE kind IN ('posting', 'matched') AND usd IS NULL) AS unpriced,
           0.12 * coalesce(sum(usd) FILTER (WHERE kind = 'posting'), 0) AS gross,
           coalesce(sum(usd) FILTER (WHERE kind = 'matched'), 0) AS eliminated
    FROM priced
    GROUP BY ALL
)
SELECT * EXCLUDE (gross, eliminated), gross::DOUBLE AS gross_revenue,
       eliminated::DOUBLE AS elimination, (gross - eliminated - 150)::DOUBLE AS net_revenue
FROM totals

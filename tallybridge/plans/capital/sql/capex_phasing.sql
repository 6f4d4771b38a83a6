WITH months AS (
    SELECT project_id, build_months, draw_weights, unnest(range(1, build_months + 1))::INT AS m,
           round(size_mw::DECIMAL(20, 4) * cost_per_mw * 1000000)::HUGEINT AS millionths
    FROM projects
    WHERE size_mw > 0 AND cost_per_mw > 0 AND build_months > 0
),
weighted AS (
    SELECT *, (10000 * greatest(coalesce(draw_weights[m], 0), 0))::HUGEINT AS given,
           if(max(given) OVER (PARTITION BY project_id) > 0, given, m * (build_months + 1 - m)) AS w
    FROM months
),
shares AS (
    SELECT *, sum(w) OVER (PARTITION BY project_id) AS total,
           if(m = build_months, 0, (2 * millionths * w + total) // (2 * total)) AS share
    FROM weighted
),
draws AS (
    SELECT *, if(m = build_months, millionths - sum(share) OVER (PARTITION BY project_id), share)
               AS draw
    FROM shares
)
SELECT project_id, m AS month_num, (draw::DECIMAL(30, 0) * 0.000001)::DECIMAL(24, 6) AS spend,
       ((sum(draw) OVER (PARTITION BY project_id ORDER BY m))::DECIMAL(30, 0) * 0.000001)
           ::DECIMAL(24, 6) AS cumulative_spend
FROM draws

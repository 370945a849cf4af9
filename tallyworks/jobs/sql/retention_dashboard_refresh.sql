WITH dated AS (
    SELECT *, strftime(transaction_date, '%Y-%m') AS month,
        min(month) OVER (PARTITION BY customer_id) AS first_month
    FROM payments
),
months AS (
    SELECT month, sum(amount)::DOUBLE AS mrr, count(DISTINCT customer_id) AS active,
        count(DISTINCT customer_id) FILTER (month = first_month) AS newcomers,
        list_distinct(list(customer_id)) AS payers,
        lag(payers) OVER (ORDER BY month) AS earlier
    FROM dated
    GROUP BY month
),
lifetime AS (
    SELECT customer_id, sum(amount) AS ltv FROM payments WHERE customer_id IS NOT NULL GROUP BY ALL
),
panels (panel, label, figures) AS (
    SELECT 'kpi', 'all', MAP {
        'mrr': arg_max(mrr, month),
        'active': arg_max(active, month),
        'avg_ltv': (SELECT avg(ltv) FROM lifetime),
        'churn_pct': avg(100 - 100 * len(list_intersect(earlier, payers)) / nullif(len(earlier), 0))
    }
    FROM (SELECT * FROM months ORDER BY month DESC LIMIT 12)
    UNION ALL
    SELECT 'month', month, MAP {
        'mrr': mrr, 'active': active, 'new': newcomers, 'returning': active - newcomers
    }
    FROM months
    UNION ALL
    SELECT 'channel', acq_channel, MAP {'customers': count(*), 'avg_ltv': avg(ltv)}
    FROM lifetime
    JOIN subscribers USING (customer_id)
    GROUP BY ALL
)
SELECT panel, label, unnest(map_keys(figures)) AS metric, unnest(map_values(figures)) AS value
FROM panels

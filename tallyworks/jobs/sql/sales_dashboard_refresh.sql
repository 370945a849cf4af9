WITH fact AS (
    SELECT i.*, order_date, customer_id, channel, status, product_name, category,
        region, country, segment
    FROM order_items AS i
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    JOIN shop_products USING (product_id)
    JOIN shop_customers USING (customer_id)
    WHERE status <> 'Cancelled'
),
best AS (
    SELECT product_name, category, sum(gross_revenue) AS revenue, sum(quantity) AS units
    FROM fact
    GROUP BY ALL
    ORDER BY revenue DESC, product_name, category
    LIMIT 10
),
panels (panel, label, detail, figures) AS (
    SELECT 'kpi', 'all', '', MAP {
        'revenue': coalesce(sum(gross_revenue), 0),
        'margin_pct': 100 * sum(gross_profit) / nullif(sum(gross_revenue), 0),
        'aov': sum(gross_revenue) / count(DISTINCT order_id),
        'return_rate_pct':
            (SELECT 100 * avg((status = 'Returned')::INT) FROM (SELECT DISTINCT * FROM shop_orders))
    }
    FROM fact
    UNION ALL
    SELECT 'month', strftime(order_date, '%Y-%m'), '', MAP {
        'revenue': sum(gross_revenue), 'profit': sum(gross_profit)
    }
    FROM fact
    GROUP BY ALL
    UNION ALL
    SELECT 'category', category, '', MAP {
        'revenue': sum(gross_revenue), 'profit': sum(gross_profit), 'units': sum(quantity)
    }
    FROM fact
    GROUP BY ALL
    UNION ALL
    SELECT 'region', region, '', MAP {
        'revenue': sum(gross_revenue), 'customers': count(DISTINCT customer_id)
    }
    FROM fact
    GROUP BY ALL
    UNION ALL
    SELECT 'top_product', product_name, category, MAP {'revenue': revenue, 'units': units} FROM best
    UNION ALL
    SELECT 'funnel', channel, '', MAP {
        'sessions': sum(sessions), 'add_to_cart': sum(add_to_cart),
        'checkout': sum(checkout), 'purchases': sum(purchases)
    }
    FROM daily_funnel
    GROUP BY ALL
)
SELECT panel, label, detail,
    unnest(map_keys(figures)) AS metric, unnest(map_values(figures)) AS value
FROM panels

WITH lines AS (
    SELECT order_date, channel, status, gross_revenue, p.product_id, category, c.customer_id, region
    FROM order_items AS i
    JOIN (SELECT DISTINCT * FROM shop_orders WHERE status <> 'Cancelled') AS o USING (order_id)
    LEFT JOIN shop_products AS p ON p.product_id = i.product_id
    LEFT JOIN shop_customers AS c ON c.customer_id = o.customer_id
),
selected AS (
    SELECT 'company' AS selection, * FROM lines
    UNION ALL
    SELECT 'peak', * FROM lines WHERE year(order_date) = 2025 AND month(order_date) >= 11
    UNION ALL
    SELECT 'core_digital', * FROM lines
    WHERE year(order_date) = 2025 AND region IN ('North Arc', 'Inner Sea')
        AND channel IN ('Online Shop', 'Phone App')
),
labelled AS (
    SELECT selection, gross_revenue,
        unnest(['month', 'category', 'top_product', 'region', 'top_customer']) AS report,
        unnest([strftime(order_date, '%Y-%m'), category, product_id, region,
            if(status = 'Completed', customer_id, NULL)]) AS label
    FROM selected
),
totals AS (
    SELECT selection, report, label, sum(gross_revenue) AS revenue
    FROM labelled WHERE label IS NOT NULL GROUP BY ALL
)
SELECT *, 100 * revenue / nullif(sum(revenue) OVER (PARTITION BY selection, report), 0) AS share_pct
FROM totals
QUALIFY report NOT LIKE 'top%'
    OR row_number() OVER (PARTITION BY selection, report ORDER BY revenue DESC, label)
        <= if(report = 'top_product', 10, 20)

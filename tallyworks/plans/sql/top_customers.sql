WITH net AS (
    SELECT *
    FROM order_items
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    WHERE status <> 'Cancelled'
)
SELECT customer_id, country, segment, sum(gross_revenue) AS revenue,
    round((100 * revenue / nullif(sum(revenue) OVER (), 0))::DECIMAL(28,9), 4)::DOUBLE
        AS share_of_total_pct
FROM net
JOIN shop_customers USING (customer_id)
WHERE status = 'Completed'
GROUP BY customer_id, country, segment
ORDER BY revenue DESC, customer_id
LIMIT 20

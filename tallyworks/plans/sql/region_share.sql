WITH net AS (
    SELECT *
    FROM order_items
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    WHERE status <> 'Cancelled'
)
SELECT region, sum(gross_revenue) AS revenue, count(DISTINCT customer_id) AS active_customers,
    round((100 * revenue / nullif(sum(revenue) OVER (), 0))::DECIMAL(28,9), 2)::DOUBLE
        AS share_of_total_pct
FROM net
JOIN shop_customers USING (customer_id)
GROUP BY region

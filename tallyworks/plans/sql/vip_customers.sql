WITH fact AS (
    SELECT i.*, order_date, customer_id, channel, status, product_name, category,
        region, country, segment
    FROM order_items AS i
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    JOIN shop_products USING (product_id)
    JOIN shop_customers USING (customer_id)
    WHERE status <> 'Cancelled'
)
SELECT customer_id, row_number() OVER best_first AS revenue_rank, region, segment, revenue,
    100 * sum(revenue) OVER best_first / nullif(sum(revenue) OVER (), 0) AS cumulative_share_pct
FROM (SELECT customer_id, region, segment, sum(gross_revenue) AS revenue FROM fact GROUP BY ALL)
WINDOW best_first AS (ORDER BY revenue DESC, customer_id)
QUALIFY revenue_rank <= count(*) OVER () // 10

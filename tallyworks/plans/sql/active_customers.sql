WITH aged AS (
    SELECT *, max(order_date) OVER () - order_date AS days_ago FROM shop_orders
)
SELECT count(DISTINCT customer_id) FILTER (status = 'Completed' AND days_ago <= 90)
    AS active_customers_90d
FROM aged

SELECT
    (SELECT count(*) FROM shop_orders ANTI JOIN shop_customers USING (customer_id))
        AS orders_unknown_customer,
    (SELECT count(*) FROM order_items ANTI JOIN shop_products USING (product_id))
        AS lines_unknown_product,
    (SELECT count(*) - count(DISTINCT order_id) FROM shop_orders) AS duplicate_order_rows,
    (SELECT count(*) FROM order_items WHERE quantity <= 0) AS non_positive_quantities,
    (SELECT count(*) FROM order_items WHERE gross_revenue < 0) AS negative_revenue_lines

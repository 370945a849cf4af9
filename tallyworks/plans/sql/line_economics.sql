SELECT order_item_id, product_id, quantity,
    quantity * p.unit_price::DECIMAL(38,2) AS list_revenue,
    quantity * p.unit_cost::DECIMAL(38,2) AS list_cost,
    list_revenue - list_cost AS list_profit,
    list_revenue - gross_revenue AS revenue_gap
FROM order_items
JOIN shop_products AS p USING (product_id)

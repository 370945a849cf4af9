WITH valued AS (
    SELECT o.*, sum(gross_revenue) AS revenue, sum(gross_profit) AS profit
    FROM (SELECT DISTINCT * FROM shop_orders) AS o
    LEFT JOIN order_items USING (order_id)
    GROUP BY ALL
)
SELECT round(avg(revenue)::DECIMAL(28,9), 2)::DOUBLE AS aov
FROM valued
WHERE status = 'Completed'

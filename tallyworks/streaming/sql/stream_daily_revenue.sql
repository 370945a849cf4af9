WITH net AS (
    SELECT *
    FROM order_items
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    WHERE status <> 'Cancelled'
)
SELECT order_date, channel, count(*) AS line_count, sum(quantity)::BIGINT AS units_sold,
    sum(gross_revenue) AS revenue, sum(gross_profit) AS gross_profit
FROM net
GROUP BY ALL

SELECT order_date, channel, count(*) AS purchases
FROM (SELECT DISTINCT * FROM shop_orders)
GROUP BY ALL

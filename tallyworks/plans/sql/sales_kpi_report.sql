WITH valued AS (
    SELECT o.*, sum(gross_revenue) AS revenue, sum(gross_profit) AS profit
    FROM (SELECT DISTINCT * FROM shop_orders) AS o
    LEFT JOIN order_items USING (order_id)
    GROUP BY ALL
),
totals AS (
    SELECT sum(revenue) FILTER (status <> 'Cancelled') AS net_revenue,
        sum(profit) FILTER (status <> 'Cancelled') AS gross_profit,
        avg(revenue) FILTER (status = 'Completed') AS order_value,
        avg((status = 'Returned')::INT) AS returned,
        count(DISTINCT customer_id) FILTER (
            status = 'Completed' AND order_date >= (SELECT max(order_date) - 90 FROM shop_orders)
        ) AS active_customers_90d
    FROM valued
)
SELECT net_revenue, gross_profit,
    round((100 * gross_profit / nullif(net_revenue, 0))::DECIMAL(28,9), 2)::DOUBLE
        AS gross_margin_pct,
    round(order_value::DECIMAL(28,9), 2)::DOUBLE AS aov,
    round((100 * returned)::DECIMAL(28,9), 2)::DOUBLE AS return_rate_pct,
    active_customers_90d
FROM totals

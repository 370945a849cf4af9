WITH valued AS (
    SELECT o.*, sum(gross_revenue) AS revenue, sum(gross_profit) AS profit
    FROM (SELECT DISTINCT * FROM shop_orders) AS o
    LEFT JOIN order_items USING (order_id)
    GROUP BY ALL
),
placed AS (
    SELECT valued.*, date_trunc('month', order_date)::DATE AS month,
        coalesce(region, '(unknown)') AS region
    FROM valued
    LEFT JOIN shop_customers USING (customer_id)
),
slices AS (
    SELECT month, region, channel,
        count(*) AS order_count,
        count(DISTINCT customer_id) AS customer_count,
        coalesce(sum(revenue) FILTER (status <> 'Cancelled'), 0) AS net_revenue,
        coalesce(sum(profit) FILTER (status <> 'Cancelled'), 0) AS gross_profit,
        avg(revenue) FILTER (status = 'Completed') AS order_value,
        avg((status = 'Returned')::INT) AS returned
    FROM placed
    GROUP BY CUBE (month, region, channel)
    HAVING count(*) > 0
)
SELECT * EXCLUDE (order_value, returned),
    round((100 * gross_profit / nullif(net_revenue, 0))::DECIMAL(28,9), 2)::DOUBLE
        AS gross_margin_pct,
    round(order_value::DECIMAL(28,9), 2)::DOUBLE AS aov,
    round((100 * returned)::DECIMAL(28,9), 2)::DOUBLE AS return_rate_pct
FROM slices

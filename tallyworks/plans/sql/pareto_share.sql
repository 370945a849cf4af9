WITH fact AS (
    SELECT i.*, order_date, customer_id, channel, status, product_name, category,
        region, country, segment
    FROM order_items AS i
    JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
    JOIN shop_products USING (product_id)
    JOIN shop_customers USING (customer_id)
    WHERE status <> 'Cancelled'
),
ranked AS (
    SELECT sum(gross_revenue) AS revenue, row_number() OVER (ORDER BY revenue DESC) AS place
    FROM fact
    GROUP BY customer_id
),
cuts AS (
    SELECT unnest([10, 20]) AS top_pct, count(*) AS buyers, sum(revenue) AS total FROM ranked
)
SELECT top_pct, buyers, count(place) AS top_buyers, coalesce(sum(revenue), 0) AS top_revenue,
    100 * top_revenue / nullif(total, 0) AS share_pct
FROM cuts
LEFT JOIN ranked ON place <= buyers * top_pct // 100
GROUP BY top_pct, buyers, total

WITH bought AS (
    SELECT DISTINCT order_id, product_id
    FROM order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE quantity > 0 AND status <> 'Cancelled'
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM bought
)
SELECT a.product_id AS product_a, b.product_id AS product_b,
    a.baskets AS baskets_a, b.baskets AS baskets_b, count(*) AS baskets_both,
    count(*) / a.baskets AS confidence_a_to_b, count(*) / b.baskets AS confidence_b_to_a,
    (SELECT count(DISTINCT order_id) FROM bought) * count(*) / (a.baskets * b.baskets) AS lift
FROM counted AS a JOIN counted AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 5

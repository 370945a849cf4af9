WITH preferred AS (
    SELECT warehouse_id, avg((status = 'Failed')::INT) AS failure_share, avg(shipping_cost) AS price
    FROM shipments
    WHERE carrier = 'DHL'
    GROUP BY ALL
)
SELECT warehouse_id, carrier, count(*) AS shipments,
    count(*) FILTER (status = 'Failed') AS failures,
    sum(shipping_cost) + 40 * failures AS current_cost,
    count(*) * failure_share AS switched_failures,
    count(*) * price + 40 * switched_failures AS switched_cost,
    round((current_cost - switched_cost)::DECIMAL(28,9), 2)::DOUBLE AS saving
FROM shipments
LEFT JOIN preferred USING (warehouse_id)
WHERE carrier <> 'DHL'
GROUP BY warehouse_id, carrier, failure_share, price

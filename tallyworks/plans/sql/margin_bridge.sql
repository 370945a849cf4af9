WITH sold AS (
    SELECT product_id, category, date_trunc('month', order_date)::DATE AS month,
        sum(quantity) AS units, sum(gross_revenue) AS revenue, sum(cost) AS costs
    FROM order_items
    JOIN (SELECT DISTINCT * FROM shop_orders WHERE status <> 'Cancelled') USING (order_id)
    JOIN shop_products USING (product_id)
    GROUP BY ALL
),
earlier AS (
    SELECT * REPLACE ((month + INTERVAL 1 YEAR)::DATE AS month) FROM sold
),
compared AS (
    SELECT month, category, coalesce(n.units > 0 AND e.units > 0, false) AS in_both,
        n.units AS units_now, e.units AS units_then,
        coalesce(n.revenue - n.costs, 0) AS profit_now,
        coalesce(e.revenue - e.costs, 0) AS profit_then,
        n.units * (n.revenue / n.units - e.revenue / e.units) AS from_price,
        n.units * (e.costs / e.units - n.costs / n.units) AS from_cost
    FROM sold AS n FULL JOIN earlier AS e USING (product_id, category, month)
    WHERE month IN (SELECT month FROM sold INTERSECT SELECT month FROM earlier)
),
effects AS (
    SELECT month, category, sum(profit_then) AS prev_year_profit, sum(profit_now) AS profit,
        coalesce(sum(profit_then) FILTER (in_both)
            * (sum(units_now) FILTER (in_both) / sum(units_then) FILTER (in_both) - 1), 0)
            AS volume_effect,
        coalesce(sum(from_price) FILTER (in_both), 0) AS price_effect,
        coalesce(sum(from_cost) FILTER (in_both), 0) AS cost_effect,
        coalesce(sum(profit_now - profit_then) FILTER (NOT in_both), 0) AS range_effect
    FROM compared
    GROUP BY month, category
)
SELECT month, category, prev_year_profit, profit, volume_effect,
    profit - prev_year_profit - range_effect - price_effect - cost_effect - volume_effect
        AS mix_effect,
    price_effect, cost_effect, range_effect
FROM effects

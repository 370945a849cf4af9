WITH judged AS (
    SELECT *, (status = 'On-time')::INT AS kept, (status = 'Failed')::INT AS lost FROM shipments
)
SELECT carrier, count(*) AS shipments,
    round((100 * avg(kept))::DECIMAL(28,9), 2)::DOUBLE AS on_time_pct,
    round((100 * avg(lost))::DECIMAL(28,9), 2)::DOUBLE AS failed_pct,
    round(avg(transit_days)::DECIMAL(28,9), 2)::DOUBLE AS avg_transit_days,
    round(avg(shipping_cost)::DECIMAL(28,9), 2)::DOUBLE AS avg_cost,
    round((sum(shipping_cost) / nullif(sum(kept), 0))::DECIMAL(28,9), 2)::DOUBLE
        AS cost_per_on_time_delivery,
    round((avg(shipping_cost) / nullif(sum(kept), 0))::DECIMAL(28,9), 2)::DOUBLE
        AS avg_cost_over_on_time_count
FROM judged
GROUP BY ALL

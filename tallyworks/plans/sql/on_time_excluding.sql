WITH judged AS (
    SELECT warehouse_id, 100 * (status = 'On-time')::INT AS points FROM shipments
)
SELECT warehouse_id, count(*) AS shipments, avg(points) AS on_time_pct,
    (SELECT avg(points) FROM judged) AS overall_on_time_pct,
    (SELECT avg(points) FROM judged WHERE warehouse_id <> site.warehouse_id) AS on_time_pct_without
FROM judged AS site
GROUP BY warehouse_id

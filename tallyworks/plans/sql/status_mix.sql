SELECT product_line, count(*) AS shipments,
    count(*) FILTER (status = 'On-time') AS on_time,
    count(*) FILTER (status = 'Late') AS late,
    count(*) FILTER (status = 'Failed') AS failed,
    100 * on_time / count(*) AS on_time_pct,
    100 * late / count(*) AS late_pct,
    100 * failed / count(*) AS failed_pct
FROM shipments
GROUP BY product_line

WITH days AS (
    SELECT ship_date, count(*) AS shipments, 100 * count_if(status = 'On-time') AS points
    FROM shipments
    GROUP BY ALL
)
SELECT ship_date, shipments,
    round((points / shipments)::DECIMAL(28,9), 2)::DOUBLE AS on_time_pct,
    round((sum(points) OVER recent / sum(shipments) OVER recent)::DECIMAL(28,9), 2)::DOUBLE
        AS rolling_30d_on_time_pct
FROM days
WINDOW recent AS (ORDER BY ship_date ROWS 29 PRECEDING)

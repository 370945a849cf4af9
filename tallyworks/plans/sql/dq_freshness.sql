SELECT 'freshness' AS check_name, count(*) AS rows_total,
    count(*) FILTER (load_timestamp > ship_date + INTERVAL 24 HOURS) AS late_rows,
    round((100 * late_rows / nullif(rows_total, 0))::DECIMAL(28,9), 3)::DOUBLE AS late_arrival_pct
FROM shipments_raw

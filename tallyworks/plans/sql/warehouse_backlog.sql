WITH sound AS (
    SELECT * FROM shipments WHERE ship_date >= order_date
),
calendar AS (
    SELECT unnest(generate_series(min(order_date), max(ship_date), INTERVAL 1 DAY))::DATE AS as_of
    FROM sound
),
seen AS (
    SELECT *, if(order_date <= as_of AND as_of < ship_date, as_of - order_date, NULL) AS wait
    FROM sound, calendar
)
SELECT warehouse_id, as_of,
    count(*) FILTER (order_date = as_of) AS received,
    count(*) FILTER (ship_date = as_of) AS dispatched,
    count(wait) AS backlog,
    if(processing_sla_days IS NULL, NULL, count(*) FILTER (wait >= processing_sla_days)) AS overdue,
    max(wait)::INT AS oldest_wait_days
FROM seen LEFT JOIN warehouses USING (warehouse_id)
GROUP BY warehouse_id, as_of, processing_sla_days

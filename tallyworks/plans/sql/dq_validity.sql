SELECT 'validity' AS check_name,
    count(*) FILTER (delivery_date::DATE < order_date) AS bad_date_order,
    count(*) FILTER (shipping_cost < 0) AS negative_cost,
    count(*) FILTER (total_days > 30) AS extreme_lead_time
FROM shipments_raw

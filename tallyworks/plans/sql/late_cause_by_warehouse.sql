WITH listed AS (
    SELECT warehouse_id, status, greatest(processing_days - processing_sla_days, 0) AS overrun,
        overrun > 0 AND total_days - overrun <= 7 AS own_fault
    FROM shipments
    JOIN warehouses USING (warehouse_id)
),
causes AS (
    SELECT warehouse_id,
        count(*) FILTER (status = 'Late' AND own_fault) AS late_by_processing,
        count(*) FILTER (status = 'Late' AND NOT own_fault) AS late_by_transit,
        avg(overrun) AS avg_overrun_days
    FROM listed
    GROUP BY ALL
),
sites AS (
    SELECT warehouse_id, count(*) FILTER (status = 'Late') AS late_shipments
    FROM shipments
    GROUP BY ALL
)
SELECT * FROM sites LEFT JOIN causes USING (warehouse_id)

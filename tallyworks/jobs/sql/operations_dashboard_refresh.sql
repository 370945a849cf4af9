WITH hits AS (
    SELECT *,
        (order_date IS NULL)::INT AS no_order_date,
        (warehouse_city IS NULL)::INT AS no_city,
        (delivery_date IS NULL)::INT AS no_delivery,
        (shipping_cost < 0 IS TRUE)::INT AS below_zero,
        (delivery_date::DATE < order_date IS TRUE)::INT AS too_early,
        (carrier IN ('DHL', 'FedEx', 'UPS', 'USPS', 'Local') IS NOT TRUE)::INT AS odd_carrier,
        (row_number() OVER (PARTITION BY shipment_id ORDER BY ingest_seq) > 1)::INT AS seen_before
    FROM shipments_raw
),
judged AS (
    SELECT *, 100 * (status = 'On-time')::INT AS kept, 100 * (status = 'Failed')::INT AS lost
    FROM shipments
),
panels (panel, label, figures) AS (
    SELECT 'kpi', 'all', MAP {
        'on_time_pct': avg(kept), 'failed_pct': avg(lost),
        'avg_cost': avg(shipping_cost), 'avg_lead_time': avg(total_days)
    }
    FROM judged
    UNION ALL
    SELECT 'carrier', carrier, MAP {
        'on_time_pct': avg(kept), 'failed_pct': avg(lost), 'avg_cost': avg(shipping_cost)
    }
    FROM judged
    GROUP BY carrier
    UNION ALL
    SELECT 'day', ship_date::VARCHAR, MAP {
        'on_time_pct': avg(kept),
        'rolling_pct':
            if(count(*) OVER days < 5, NULL, sum(sum(kept)) OVER days / sum(count(*)) OVER days)
    }
    FROM judged
    GROUP BY ship_date
    WINDOW days AS (ORDER BY ship_date ROWS 29 PRECEDING)
    UNION ALL
    SELECT 'quality', 'all', MAP {
        'dq_score': 100 - 100
            * avg(no_order_date + no_city + below_zero + too_early + odd_carrier + seen_before)
    }
    FROM hits
)
SELECT panel, label, unnest(map_keys(figures)) AS metric, unnest(map_values(figures)) AS value
FROM panels

SELECT round((100 * avg((status = 'Returned')::INT))::DECIMAL(28,9), 2)::DOUBLE AS return_rate_pct
FROM (SELECT DISTINCT * FROM shop_orders)

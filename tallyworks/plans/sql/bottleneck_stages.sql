SELECT stage,
    round(avg(days)::DECIMAL(28,9), 2)::DOUBLE AS avg_days,
    round(stddev_pop(days)::DECIMAL(28,9), 2)::DOUBLE AS stddev_days,
    round(quantile_cont(days::DOUBLE, 0.95)::DECIMAL(28,9), 2)::DOUBLE AS p95_days
FROM (VALUES ('Processing', 'processing_days'), ('Transit', 'transit_days'))
    AS stages (stage, source)
LEFT JOIN (FROM shipments UNPIVOT (days FOR source IN (processing_days, transit_days)))
    USING (source)
GROUP BY stage

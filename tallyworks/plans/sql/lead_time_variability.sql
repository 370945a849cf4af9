SELECT region, count(*) AS shipments, avg(total_days) AS avg_lead_time_days,
    stddev_samp(total_days) AS stddev_lead_time_days
FROM shipments
GROUP BY ALL

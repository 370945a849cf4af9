SELECT warehouse_id, carrier, count(*) AS shipments,
    count(*) FILTER (status = 'Failed') AS failures,
    100 * failures / count(*) AS failure_rate_pct,
    100 * failures / nullif(sum(failures) OVER (), 0) AS share_of_failures_pct,
    100 * count(*) / sum(count(*)) OVER () AS share_of_shipments_pct
FROM shipments
GROUP BY warehouse_id, carrier

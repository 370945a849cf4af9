WITH lifetime AS (
    SELECT s.*, sum(amount) AS ltv
    FROM subscribers AS s
    JOIN payments USING (customer_id)
    GROUP BY ALL
)
SELECT acq_channel, count(*) AS customers,
    round(avg(ltv)::DECIMAL(28,9), 2)::DOUBLE AS avg_ltv,
    sum(ltv) AS total_revenue,
    avg(ltv) / (SELECT nullif(avg(ltv), 0) FROM lifetime) AS index_vs_overall,
    avg(ltv) / nullif(max(avg(ltv)) OVER (), 0) AS index_vs_best
FROM lifetime
GROUP BY acq_channel

WITH lifetime AS (
    SELECT s.*, sum(amount) AS ltv
    FROM subscribers AS s
    JOIN payments USING (customer_id)
    GROUP BY ALL
)
SELECT country, count(*) AS customers, avg(ltv) AS avg_ltv, sum(ltv) AS total_revenue,
    avg_ltv / (SELECT nullif(avg(ltv), 0) FROM lifetime) AS index_vs_overall,
    avg_ltv / nullif(max(avg_ltv) OVER (), 0) AS index_vs_best
FROM lifetime
GROUP BY country

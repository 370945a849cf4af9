WITH rfm AS (
    SELECT customer_id,
        ((SELECT max(transaction_date) FROM payments) - max(transaction_date))::INT AS recency,
        count(*) AS frequency, sum(amount) AS monetary
    FROM payments
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
placed AS (
    SELECT *,
        rank() OVER (ORDER BY recency) - 1 AS r,
        row_number() OVER (ORDER BY frequency, customer_id) - 1 AS f,
        row_number() OVER (ORDER BY monetary, customer_id) - 1 AS m,
        (count(*) OVER () - 1) // 3 AS low,
        (2 * count(*) OVER () - 2) // 3 AS high
    FROM rfm
)
SELECT customer_id, recency, frequency, monetary,
    CASE WHEN r <= low THEN 1 WHEN r <= high THEN 2 ELSE 3 END AS r_score,
    CASE WHEN f <= low THEN 3 WHEN f <= high THEN 2 ELSE 1 END AS f_score,
    CASE WHEN m <= low THEN 3 WHEN m <= high THEN 2 ELSE 1 END AS m_score,
    CASE
        WHEN r_score = 1 AND f_score = 1 AND m_score = 1 THEN 'Champions'
        WHEN r_score = 1 AND f_score <= 2 THEN 'Promising'
        WHEN r_score = 3 AND f_score = 1 THEN 'At Risk'
        WHEN r_score = 3 THEN 'Lost'
        ELSE 'Loyal'
    END AS segment
FROM placed

WITH stages AS (
    SELECT channel,
        unnest([1, 2, 3, 4]) AS stage_no,
        unnest(['Sessions', 'Add to Cart', 'Checkout', 'Purchase']) AS stage,
        unnest([sessions, add_to_cart, checkout, purchases]) AS reached,
        sessions
    FROM daily_funnel
)
SELECT channel, stage_no, stage, sum(reached)::BIGINT AS stage_count,
    100 * sum(reached) / nullif(sum(sessions), 0) AS pct_of_first
FROM stages
GROUP BY ALL

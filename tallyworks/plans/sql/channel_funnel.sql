WITH totals AS (
    SELECT channel, sum(COLUMNS(* EXCLUDE (funnel_date, channel)))::BIGINT
    FROM daily_funnel
    GROUP BY channel
)
SELECT channel, sessions, add_to_cart, checkout, purchases,
    round((100 * add_to_cart / nullif(sessions, 0))::DECIMAL(28,9), 2)::DOUBLE AS atc_rate_pct,
    round((100 * checkout / nullif(add_to_cart, 0))::DECIMAL(28,9), 2)::DOUBLE AS checkout_rate_pct,
    round((100 * purchases / nullif(checkout, 0))::DECIMAL(28,9), 2)::DOUBLE AS purchase_rate_pct,
    round((100 * purchases / nullif(sessions, 0))::DECIMAL(28,9), 2)::DOUBLE AS overall_conv_pct
FROM totals

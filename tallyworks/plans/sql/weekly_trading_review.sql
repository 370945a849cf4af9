WITH valued AS (
    SELECT o.*, sum(gross_revenue) AS revenue, sum(gross_profit) AS profit
    FROM (SELECT DISTINCT * FROM shop_orders) AS o
    LEFT JOIN order_items USING (order_id)
    GROUP BY ALL
),
trading AS (
    SELECT date_trunc('week', order_date)::DATE AS week_start, channel,
        count(*) AS orders,
        sum(revenue) FILTER (status <> 'Cancelled') AS takings,
        sum(profit) FILTER (status <> 'Cancelled') AS margin,
        avg(revenue) FILTER (status = 'Completed') AS order_value,
        avg((status = 'Returned')::INT) AS returned
    FROM valued
    GROUP BY ALL
),
visits AS (
    SELECT date_trunc('week', funnel_date)::DATE AS week_start, channel,
        sum(purchases) / nullif(sum(sessions), 0) AS converted
    FROM daily_funnel
    GROUP BY ALL
),
weeks AS (
    SELECT week_start, channel,
        coalesce(orders, 0) AS order_count,
        coalesce(takings, 0) AS net_revenue,
        round((100 * margin / nullif(takings, 0))::DECIMAL(28,9), 2)::DOUBLE AS margin_pct,
        round(order_value::DECIMAL(28,9), 2)::DOUBLE AS aov,
        round((100 * returned)::DECIMAL(28,9), 2)::DOUBLE AS return_rate_pct,
        round((100 * converted)::DECIMAL(28,9), 2)::DOUBLE AS conversion_pct
    FROM trading
    FULL JOIN visits USING (week_start, channel)
),
a_year_on AS (
    SELECT week_start + 364 AS week_start, channel, nullif(net_revenue, 0) AS earlier FROM weeks
)
SELECT weeks.*,
    round((100 * (net_revenue - earlier) / earlier)::DECIMAL(28,9), 2)::DOUBLE AS yoy_growth_pct,
    (make_date(year(week_start), 11, 1) - week_start BETWEEN 0 AND 6 AND yoy_growth_pct < 20)
        IS TRUE AS alert
FROM weeks
LEFT JOIN a_year_on USING (week_start, channel)

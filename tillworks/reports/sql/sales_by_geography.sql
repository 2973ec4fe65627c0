WITH located AS (
    SELECT sale.*, coalesce(nullif(lower(trim(shipping_country, ' ')), ''), '(none)') AS country,
        coalesce(nullif(lower(trim(shipping_state, ' ')), ''), '(none)') AS state
    FROM sale LEFT JOIN raw_users USING (user_id)
)
SELECT country, state, count(*) AS units, count(DISTINCT order_id) AS order_count,
    count(DISTINCT user_id) AS customer_count, sum(net_revenue_usd) AS net_revenue,
    first(product_id ORDER BY sold DESC, product_id) AS top_product_id
FROM (SELECT *, count(product_id) OVER (PARTITION BY country, state, product_id) AS sold FROM located) GROUP BY ALL

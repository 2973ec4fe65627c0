WITH weekly AS (
    SELECT p.product_id, ((date_key - launched) // 7 + 1)::INT AS week_no, count(*) AS shop_units,
        count(*) FILTER (s.product_id = p.product_id) AS units,
        coalesce(sum(price_usd) FILTER (s.product_id = p.product_id), 0) AS revenue
    FROM product p JOIN sale s ON date_key BETWEEN launched AND launched + 90 GROUP BY ALL
)
SELECT product_id, week_no, units, revenue,
    (sum(units) OVER (PARTITION BY product_id ORDER BY week_no))::BIGINT AS cumulative_units,
    shop_units, units / shop_units AS unit_share
FROM weekly

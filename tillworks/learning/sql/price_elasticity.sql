WITH weekly AS (
    SELECT product_id, ((sum(price_usd) * 200)::BIGINT + count(*)) // (2 * count(*)) / 100 AS price,
        count(*) / sum(count(*)) OVER (PARTITION BY date_trunc('week', date_key)) AS unit_share
    FROM line WHERE product_id IS NOT NULL AND price_usd > 0 GROUP BY product_id, date_trunc('week', date_key)
)
SELECT product_id, count(*) AS week_count, count(DISTINCT price) AS price_levels,
    regr_slope(ln(unit_share), ln(price)) AS elasticity, regr_intercept(ln(unit_share), ln(price)) AS intercept
FROM weekly GROUP BY ALL HAVING week_count >= 12 AND price_levels >= 2

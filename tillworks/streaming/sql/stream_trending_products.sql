SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id))::INT AS units_rank,
    product_id, count(*) AS units, sum(price_usd) AS revenue
FROM (SELECT date_key - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start, product_id, price_usd FROM line)
WHERE product_id IS NOT NULL GROUP BY window_start, product_id QUALIFY units_rank <= 5

WITH last_year AS (
    SELECT * FROM sale WHERE date_key BETWEEN DATE '2025-04-01' AND DATE '2026-03-31'
), credited AS (
    SELECT product_id, product_name,
        (SELECT count(*) FROM last_year s WHERE s.product_id = p.product_id) AS units,
        (SELECT coalesce(sum(net_profit_usd), 0) FROM last_year s WHERE s.product_id = p.product_id) AS own_profit,
        (SELECT coalesce(sum(net_profit_usd), 0) FROM last_year s
            WHERE s.primary_product_id = p.product_id AND s.product_id <> p.product_id) AS addon_profit
    FROM product p WHERE launched < DATE '2025-04-01'
)
SELECT *, own_profit + addon_profit AS contribution,
    (row_number() OVER (ORDER BY own_profit + addon_profit, product_id))::INT AS weakness_rank
FROM credited

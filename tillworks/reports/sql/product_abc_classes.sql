WITH ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(net_revenue) OVER best_first AS so_far,
        sum(net_revenue) OVER (PARTITION BY year) AS whole
    FROM (
        SELECT year(date_key)::INT AS year, product_id, sum(net_revenue_usd) AS net_revenue
        FROM sale WHERE product_id IS NOT NULL GROUP BY ALL HAVING net_revenue > 0
    ) WINDOW best_first AS (PARTITION BY year ORDER BY net_revenue DESC, product_id)
)
SELECT year, product_id, net_revenue, place::INT AS revenue_rank, so_far::DOUBLE / whole::DOUBLE AS cumulative_share,
    CASE WHEN so_far - net_revenue < 0.80 * whole THEN 'A'
        WHEN so_far - net_revenue < 0.95 * whole THEN 'B' ELSE 'C' END AS abc_class
FROM ranked

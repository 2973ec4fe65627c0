WITH sold AS (
    SELECT product_id, month, sum(price_usd) AS taken
    FROM sale JOIN product USING (product_id) WHERE in_calendar GROUP BY ALL
), monthly AS (
    SELECT product_id, month, coalesce(taken, 0) AS revenue FROM (
        SELECT product_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
        FROM sold GROUP BY product_id
    ) LEFT JOIN sold USING (product_id, month)
)
SELECT m.*, (m.revenue - last_month.revenue)::DOUBLE / nullif(last_month.revenue, 0)::DOUBLE AS month_growth,
    (m.revenue - last_year.revenue)::DOUBLE / nullif(last_year.revenue, 0)::DOUBLE AS year_growth,
    m.revenue::DOUBLE / nullif(sum(m.revenue) OVER (PARTITION BY m.month), 0)::DOUBLE AS revenue_share,
    (rank() OVER (PARTITION BY m.month ORDER BY m.revenue DESC))::INT AS revenue_rank
FROM monthly m
LEFT JOIN monthly last_month ON last_month.product_id = m.product_id AND last_month.month + INTERVAL 1 MONTH = m.month
LEFT JOIN monthly last_year ON last_year.product_id = m.product_id AND last_year.month + INTERVAL 1 YEAR = m.month

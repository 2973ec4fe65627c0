WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS holders, count(DISTINCT order_id) OVER () AS baskets
    FROM basket
), pair AS (
    SELECT a.product_id, b.product_id AS partner_id, a.holders, b.holders AS partner_holders, a.baskets,
        count(*) AS order_count, sum(coalesce(a.profit + b.profit, a.profit, b.profit)) AS pair_gross_profit
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL
)
SELECT product_id, partner_id,
    (row_number() OVER (PARTITION BY product_id ORDER BY order_count DESC, partner_id))::INT AS partner_rank,
    order_count, order_count / holders AS confidence, (order_count * baskets) / (holders * partner_holders) AS lift,
    pair_gross_profit
FROM pair WHERE order_count >= 3 AND order_count * baskets > holders * partner_holders
QUALIFY partner_rank <= 3

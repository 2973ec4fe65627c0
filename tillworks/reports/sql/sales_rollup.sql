SELECT grain, period_start, product_id, sum(price_usd) AS revenue, sum(net_revenue_usd) AS net_revenue,
    count(*) AS units, count(DISTINCT order_id) AS order_count, count(DISTINCT user_id) AS customer_count
FROM (
    SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS grain, unnest([
        month, date_trunc('quarter', date_key)::DATE, date_trunc('year', date_key)::DATE, DATE '2010-01-01'
    ]) AS period_start
    FROM sale JOIN product USING (product_id) WHERE in_calendar
) GROUP BY grain, period_start, ROLLUP (product_id)

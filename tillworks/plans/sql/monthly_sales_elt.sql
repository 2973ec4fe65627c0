-- Without loaded_at, which is the time of the run. One value that does not fit leaves the summary empty.
SELECT * FROM month_total
WHERE NOT EXISTS (FROM line WHERE NOT coalesce(abs(price_usd) < 10000 AND abs(cogs_usd) < 10000, false))
    AND NOT EXISTS (FROM order_header WHERE NOT coalesce(abs(price_usd) < 10000 AND abs(cogs_usd) < 10000, false))
    AND NOT EXISTS (FROM product WHERE length(product_name) > 50)
    AND NOT EXISTS (FROM month_total WHERE order_count = 0 OR abs(total_revenue) >= 1e10 OR abs(avg_order_value) >= 1e8)

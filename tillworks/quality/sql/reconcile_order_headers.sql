SELECT * FROM (
    SELECT order_id, CASE
        WHEN items_purchased IS NULL THEN 'no_header'
        WHEN counted IS NULL THEN 'no_lines'
        WHEN items_purchased <> counted THEN 'item_count'
        WHEN price_usd IS DISTINCT FROM line_price THEN 'price'
        WHEN cogs_usd IS DISTINCT FROM line_cogs THEN 'cogs' END AS issue,
        items_purchased::BIGINT AS header_items, coalesce(counted, 0) AS line_items,
        price_usd AS header_price, line_price, cogs_usd AS header_cogs, line_cogs
    FROM order_header FULL JOIN (
        SELECT order_id, count(*) AS counted, sum(price_usd) AS line_price, sum(cogs_usd) AS line_cogs
        FROM line WHERE order_id IS NOT NULL GROUP BY ALL
    ) USING (order_id)
) WHERE issue IS NOT NULL

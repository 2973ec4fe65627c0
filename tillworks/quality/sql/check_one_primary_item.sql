SELECT order_id, count(*) FILTER (is_primary_item) AS primary_item_count
FROM sale GROUP BY ALL HAVING primary_item_count <> 1

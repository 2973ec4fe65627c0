WITH null_counts (table_name, column_name, failures) AS (
    SELECT *, 0 FROM source_table
    UNION ALL SELECT 'raw_order_items', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS('^(order|product)_id$')) FROM raw_order_items) ON *)
    UNION ALL SELECT 'raw_order_item_refunds', 'order_item_id', count(*) - count(order_item_id) FROM refund
    UNION ALL SELECT 'raw_website_pageviews', 'website_session_id', count(*) - count(website_session_id)
        FROM raw_website_pageviews
    UNION ALL SELECT 'int_order_items_with_refunds', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS('_id$|^price|^refund')) FROM refunded_line) ON *)
    UNION ALL SELECT 'monthly_sales_summary', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS('month|name|revenue|count')) FROM month_total) ON *)
    UNION ALL SELECT 'dim_date', unnest(['date_key', 'full_date', 'year', 'quarter', 'month']), 0
    UNION ALL SELECT 'dim_product', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS('^product')) FROM product) ON *)
    UNION ALL SELECT 'fct_order_items', * FROM (
        UNPIVOT (SELECT count(*) - count(COLUMNS('^(order|date|product|primary|price|cogs|refund|is)_')) FROM fact)
        ON *)
), keyed (table_name, column_name) AS (
    FROM source_table UNION ALL
    VALUES ('int_order_items_with_refunds', 'order_item_id'), ('dim_date', 'date_key'),
        ('dim_product', 'product_id'), ('fct_order_items', 'order_item_id')
), repeated AS (
    SELECT table_name, row_id FROM (
        SELECT table_name, row_id FROM source_key
        UNION ALL SELECT 'int_order_items_with_refunds', order_item_id FROM refunded_line
        UNION ALL SELECT 'dim_product', product_id FROM product
        UNION ALL SELECT 'fct_order_items', order_item_id FROM fact
    ) GROUP BY ALL HAVING count(*) > 1
), fact_rules AS (
    SELECT 'accepted_values', 'has_refund', 0
    UNION ALL SELECT 'relationships', 'date_key', count(*) FROM sale WHERE NOT in_calendar
    UNION ALL SELECT 'relationships', 'product_id', count(product_id) FROM sale ANTI JOIN product USING (product_id)
    UNION ALL SELECT 'relationships', 'primary_product_id', count(primary_product_id)
        FROM sale ANTI JOIN product ON product.product_id = primary_product_id
    UNION ALL SELECT 'refund_not_negative', '', count(*) FROM sale WHERE refund_amount_usd < 0
    UNION ALL SELECT 'refund_within_price', '', count(*) FROM sale WHERE refund_amount_usd > price_usd
    UNION ALL SELECT 'one_primary_item', '', count(*)
        FROM (SELECT order_id FROM sale GROUP BY ALL HAVING count(*) FILTER (is_primary_item) <> 1)
    UNION ALL SELECT 'rowcount_matches', '', (count(*) <> (SELECT count(*) FROM line))::INT FROM sale
), result (table_name, check_name, column_name, failures) AS (
    SELECT table_name, 'not_null', column_name, failures FROM null_counts
    UNION ALL SELECT table_name, 'unique', column_name, count(row_id)
        FROM keyed LEFT JOIN repeated USING (table_name) GROUP BY ALL
    UNION ALL SELECT 'dim_date', 'accepted_values', 'is_weekend', 0
    UNION ALL SELECT 'fct_order_items', * FROM fact_rules
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM result

-- Amounts go through text, their shortest decimal form, so that 1.005 gives 1.01.
WITH line AS (
    SELECT * REPLACE (
        is_primary_item <> 0 AS is_primary_item,
        TRY_CAST(price_usd::VARCHAR AS DECIMAL(12, 2)) AS price_usd,
        TRY_CAST(cogs_usd::VARCHAR AS DECIMAL(12, 2)) AS cogs_usd
    ), created_at::DATE AS date_key, date_trunc('month', created_at)::DATE AS month
    FROM raw_order_items
), order_header AS (
    SELECT * REPLACE (
        TRY_CAST(price_usd::VARCHAR AS DECIMAL(12, 2)) AS price_usd,
        TRY_CAST(cogs_usd::VARCHAR AS DECIMAL(12, 2)) AS cogs_usd
    ), date_trunc('month', created_at)::DATE AS month
    FROM raw_orders
), refund AS (
    SELECT * REPLACE (TRY_CAST(refund_amount_usd::VARCHAR AS DECIMAL(12, 2)) AS refund_amount_usd)
    FROM raw_order_item_refunds
), refunded_line AS (
    SELECT *, (
        SELECT TRY_CAST(coalesce(sum(refund_amount_usd), 0) AS DECIMAL(12, 2))
        FROM refund WHERE refund.order_item_id = line.order_item_id
    ) AS refund_amount_usd
    FROM line
), sale AS (
    SELECT l.*, user_id, primary_product_id, refund_amount_usd > 0 AS has_refund,
        TRY_CAST(l.price_usd - l.cogs_usd AS DECIMAL(12, 2)) AS gross_profit_usd,
        TRY_CAST(l.price_usd - refund_amount_usd AS DECIMAL(12, 2)) AS net_revenue_usd,
        TRY_CAST(l.price_usd - l.cogs_usd - refund_amount_usd AS DECIMAL(12, 2)) AS net_profit_usd,
        date_key BETWEEN DATE '2010-01-01' AND DATE '2040-02-12' AS in_calendar
    FROM refunded_line l JOIN raw_orders USING (order_id)
), fact AS (
    SELECT order_item_id, order_id, user_id, date_key, product_id, primary_product_id, price_usd, cogs_usd,
        refund_amount_usd, is_primary_item, gross_profit_usd, net_revenue_usd, net_profit_usd, has_refund, created_at
    FROM sale
), product AS (
    SELECT product_id, product_name, created_at::DATE AS launched FROM raw_products
), month_total AS (
    -- The average is rounded in whole cents, because DuckDB divides decimals as doubles.
    SELECT month, product_name, sum(price_usd) AS total_revenue, count(DISTINCT order_id) AS order_count,
        (sign(total_revenue) * ((abs(total_revenue * 200)::BIGINT + order_count) // nullif(2 * order_count, 0)) * 0.01)
            ::DECIMAL(22, 2) AS avg_order_value,
        count(*) AS total_items_sold
    FROM line JOIN product USING (product_id) GROUP BY month, product_name
), basket AS (
    SELECT order_id, product_id, sum(gross_profit_usd) AS profit FROM sale WHERE product_id IS NOT NULL GROUP BY ALL
), web_session AS (
    SELECT DISTINCT *, date_trunc('month', created_at)::DATE AS month,
        coalesce(nullif(lower(trim(utm_source, ' ')), ''), '(none)') AS source,
        coalesce(nullif(lower(trim(utm_campaign, ' ')), ''), '(none)') AS campaign,
        coalesce(nullif(lower(trim(device_type, ' ')), ''), '(none)') AS device
    FROM raw_website_sessions
), web_view AS (
    SELECT *, lower(split_part(pageview_url, '?', 1)) AS page,
        row_number() OVER (PARTITION BY website_session_id ORDER BY created_at, website_pageview_id) AS place
    FROM (SELECT DISTINCT * FROM raw_website_pageviews)
    WHERE website_session_id IS NOT NULL AND created_at IS NOT NULL
), line_change AS (
    SELECT DISTINCT * REPLACE (
        TRY_CAST(price_usd::VARCHAR AS DECIMAL(12, 2)) AS price_usd,
        TRY_CAST(cogs_usd::VARCHAR AS DECIMAL(12, 2)) AS cogs_usd
    ) FROM order_item_changes WHERE order_item_id IS NOT NULL
), accepted_winner AS (
    SELECT * FROM line_change
    WHERE is_deleted OR (
        created_at IS NOT NULL AND is_primary_item IS NOT NULL AND abs(price_usd) < 10000 AND abs(cogs_usd) < 10000
    )
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY changed_at DESC, change_id DESC) = 1
), merged_line AS (
    SELECT r.* REPLACE (line.price_usd AS price_usd, line.cogs_usd AS cogs_usd), NULL::BIGINT AS last_change_id
    FROM raw_order_items r JOIN line USING (order_item_id) ANTI JOIN accepted_winner USING (order_item_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, changed_at, is_deleted), change_id AS last_change_id
    FROM accepted_winner WHERE NOT is_deleted
), screened_line AS (
    SELECT *, coalesce(fault, CASE
        WHEN count(*) FILTER (is_primary_item) OVER (PARTITION BY order_id) <> 1 THEN 'primary_count'
        WHEN count(fault) OVER (PARTITION BY order_id) > 0 THEN 'same_order'
        ELSE 'published' END) AS outcome
    FROM (
        SELECT l.*, coalesce(r.paid, 0) AS paid_back, CASE
            WHEN o.order_id IS NULL THEN 'no_order'
            WHEN own.product_id IS NULL OR headline.product_id IS NULL THEN 'no_product'
            WHEN date_key NOT BETWEEN DATE '2010-01-01' AND DATE '2040-02-12' THEN 'bad_date'
            WHEN l.price_usd IS NULL OR l.cogs_usd IS NULL THEN 'bad_amount'
            WHEN paid_back < 0 OR paid_back > l.price_usd THEN 'bad_refund' END AS fault
        FROM line l
        LEFT JOIN raw_orders o ON o.order_id = l.order_id
        LEFT JOIN product own ON own.product_id = l.product_id
        LEFT JOIN product headline ON headline.product_id = o.primary_product_id
        LEFT JOIN (
            SELECT order_item_id, sum(refund_amount_usd) AS paid FROM (SELECT DISTINCT * FROM refund) GROUP BY ALL
        ) r ON r.order_item_id = l.order_item_id
    )
), source_key (table_name, column_name, row_id, created_at) AS (
    SELECT 'raw_orders', 'order_id', order_id, created_at FROM raw_orders
    UNION ALL SELECT 'raw_order_items', 'order_item_id', order_item_id, created_at FROM raw_order_items
    UNION ALL SELECT 'raw_order_item_refunds', 'order_item_refund_id', order_item_refund_id, created_at
        FROM raw_order_item_refunds
    UNION ALL SELECT 'raw_products', 'product_id', product_id, created_at FROM raw_products
    UNION ALL SELECT 'raw_users', 'user_id', user_id, created_at FROM raw_users
    UNION ALL SELECT 'raw_employees', 'employee_id', employee_id, NULL FROM raw_employees
    UNION ALL SELECT 'raw_website_sessions', 'website_session_id', website_session_id, created_at
        FROM raw_website_sessions
    UNION ALL SELECT 'raw_website_pageviews', 'website_pageview_id', website_pageview_id, created_at
        FROM raw_website_pageviews
), source_table (table_name, column_name) AS (
    VALUES ('raw_orders', 'order_id'), ('raw_order_items', 'order_item_id'),
        ('raw_order_item_refunds', 'order_item_refund_id'), ('raw_products', 'product_id'),
        ('raw_users', 'user_id'), ('raw_employees', 'employee_id'),
        ('raw_website_sessions', 'website_session_id'), ('raw_website_pageviews', 'website_pageview_id')
), source_gap (table_name, column_name, row_id) AS (
    SELECT 'raw_order_items', 'order_id', order_item_id FROM raw_order_items WHERE order_id IS NULL
    UNION ALL SELECT 'raw_order_items', 'product_id', order_item_id FROM raw_order_items WHERE product_id IS NULL
    UNION ALL SELECT 'raw_order_item_refunds', 'order_item_id', order_item_refund_id
        FROM raw_order_item_refunds WHERE order_item_id IS NULL
    UNION ALL SELECT 'raw_website_pageviews', 'website_session_id', website_pageview_id
        FROM raw_website_pageviews WHERE website_session_id IS NULL
)

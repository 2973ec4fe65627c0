WITH touch AS (
    SELECT o.month, coalesce(source, '(untracked)') AS source, price_usd,
        row_number() OVER (PARTITION BY order_id ORDER BY s.created_at, s.website_session_id) AS place,
        count(*) OVER (PARTITION BY order_id) AS places
    FROM order_header o LEFT JOIN web_session s
        ON s.user_id = o.user_id AND s.created_at BETWEEN o.created_at - INTERVAL 30 DAY AND o.created_at
)
SELECT month, source, count(*) AS touches, coalesce(sum(price_usd) FILTER (place = 1), 0) AS first_touch_revenue,
    coalesce(sum(price_usd) FILTER (place = places), 0) AS last_touch_revenue,
    coalesce(fsum(price_usd::DOUBLE / places), 0) AS linear_revenue
FROM touch GROUP BY ALL

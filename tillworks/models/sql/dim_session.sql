SELECT website_session_id, user_id, created_at AS started_at, utm_source, utm_campaign, device_type,
    coalesce(seen, 0) AS view_count, landing_url, exit_url, duration_seconds, coalesce(placed, 0) AS order_count
FROM web_session
LEFT JOIN (
    SELECT website_session_id, count(*) AS seen,
        first(pageview_url ORDER BY place) AS landing_url, last(pageview_url ORDER BY place) AS exit_url,
        (epoch_us(max(created_at)) - epoch_us(min(created_at))) // 1000000 AS duration_seconds
    FROM web_view GROUP BY ALL
) USING (website_session_id)
LEFT JOIN (SELECT website_session_id, count(*) AS placed FROM raw_orders GROUP BY ALL) USING (website_session_id)

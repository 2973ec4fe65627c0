SELECT month, page AS landing_page, count(*) AS sessions, count(*) FILTER (seen = 1) / count(*) AS bounce_rate,
    count(*) FILTER (website_session_id IN (SELECT website_session_id FROM raw_orders)) / count(*) AS conversion_rate
FROM web_session s
JOIN (SELECT *, count(*) OVER (PARTITION BY website_session_id) AS seen FROM web_view) USING (website_session_id)
WHERE place = 1 AND page IS NOT NULL AND s.created_at IS NOT NULL GROUP BY month, page

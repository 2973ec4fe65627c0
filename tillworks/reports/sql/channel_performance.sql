SELECT s.month, source, campaign, count(DISTINCT s.website_session_id) AS sessions,
    count(DISTINCT o.website_session_id) AS converted_sessions, converted_sessions / sessions AS conversion_rate,
    count(DISTINCT o.order_id) AS order_count, coalesce(sum(net_revenue_usd), 0) AS net_revenue
FROM web_session s
LEFT JOIN raw_orders o ON o.website_session_id = s.website_session_id
LEFT JOIN sale ON sale.order_id = o.order_id
WHERE s.created_at IS NOT NULL GROUP BY s.month, source, campaign

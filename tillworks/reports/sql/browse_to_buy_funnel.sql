WITH at_product AS (
    SELECT website_session_id, min(place) AS product_place FROM web_view WHERE page LIKE '/product/%' GROUP BY ALL
), at_cart AS (
    SELECT website_session_id, min(place) AS cart_place FROM web_view JOIN at_product USING (website_session_id)
    WHERE page = '/cart' AND place > product_place GROUP BY ALL
), at_billing AS (
    SELECT website_session_id, min(place) AS billing_place FROM web_view JOIN at_cart USING (website_session_id)
    WHERE page = '/billing' AND place > cart_place GROUP BY ALL
)
SELECT month, device, count(*) AS sessions, count(product_place) AS saw_product, count(cart_place) AS reached_cart,
    count(billing_place) AS reached_billing,
    count(billing_place) FILTER (website_session_id IN (SELECT website_session_id FROM raw_orders)) AS ordered,
    count(billing_place) FILTER (website_session_id IN (SELECT website_session_id FROM raw_orders)) / sessions
        AS conversion_rate
FROM web_session
LEFT JOIN at_product USING (website_session_id)
LEFT JOIN at_cart USING (website_session_id)
LEFT JOIN at_billing USING (website_session_id)
WHERE created_at IS NOT NULL GROUP BY month, device

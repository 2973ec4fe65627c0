WITH paused AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY website_session_id ORDER BY place) + INTERVAL 30 MINUTE
        AS starts_anew
    FROM web_view
), numbered AS (
    SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY website_session_id ORDER BY place) AS visit FROM paused
)
SELECT website_session_id, min(created_at) AS visit_start, max(created_at) AS visit_end, count(*) AS view_count,
    first(pageview_url ORDER BY place) AS entry_url
FROM numbered GROUP BY website_session_id, visit

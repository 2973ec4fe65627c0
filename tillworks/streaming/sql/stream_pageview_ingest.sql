SELECT DISTINCT *, created_at::DATE AS view_date,
    CASE WHEN website_session_id IS NULL THEN 'no_session' WHEN created_at IS NULL THEN 'no_time' ELSE 'accepted' END
        AS outcome
FROM raw_website_pageviews

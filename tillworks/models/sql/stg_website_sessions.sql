SELECT * REPLACE (is_repeat_session <> 0 AS is_repeat_session) FROM raw_website_sessions

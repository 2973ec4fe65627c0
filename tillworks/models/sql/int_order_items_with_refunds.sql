SELECT * EXCLUDE (created_at, date_key, month), created_at FROM refunded_line

SELECT order_id, user_id, * EXCLUDE (order_id, user_id, created_at, month), created_at FROM order_header

SELECT table_name, max(created_at) FILTER (created_at < DATE '2026-04-01') AS newest_at,
    count(*) FILTER (created_at >= DATE '2026-04-01') AS future_rows,
    (DATE '2026-03-31' - newest_at::DATE)::INT AS days_behind, coalesce(days_behind <= 1, false) AS is_fresh
FROM source_table LEFT JOIN source_key USING (table_name)
WHERE table_name NOT IN ('raw_products', 'raw_users', 'raw_employees') GROUP BY table_name

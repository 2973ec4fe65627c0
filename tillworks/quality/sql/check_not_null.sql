SELECT table_name, column_name, row_id, count(*) AS row_count FROM source_gap GROUP BY ALL

SELECT table_name, column_name, row_id, count(*) AS row_count FROM source_key GROUP BY ALL HAVING count(*) > 1

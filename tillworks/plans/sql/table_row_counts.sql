SELECT table_name, count(row_id) AS row_count FROM source_table LEFT JOIN source_key USING (table_name) GROUP BY ALL

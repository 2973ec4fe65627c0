SELECT * REPLACE (TRY_CAST(salary::VARCHAR AS DECIMAL(12, 2)) AS salary) FROM raw_employees

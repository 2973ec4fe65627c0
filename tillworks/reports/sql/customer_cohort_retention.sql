WITH cohort AS (
    SELECT user_id, min(month) AS cohort_month, count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM order_header WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size,
    count(DISTINCT user_id) AS active_customers, active_customers / cohort_size AS retention,
    count(*) AS order_count, sum(price_usd) AS revenue
FROM order_header JOIN cohort USING (user_id) GROUP BY cohort_month, months_since, cohort_size

-- Without loaded_at, which is the time of the run.
SELECT * FROM month_total

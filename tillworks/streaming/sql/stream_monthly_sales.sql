SELECT * FROM month_total

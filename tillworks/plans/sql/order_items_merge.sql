SELECT * FROM merged_line

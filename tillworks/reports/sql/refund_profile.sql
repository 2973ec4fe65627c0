SELECT count(*) AS total_lines, count(*) FILTER (refund_amount_usd > 0) AS lines_with_refund,
    sum(refund_amount_usd) AS total_refunded
FROM refunded_line

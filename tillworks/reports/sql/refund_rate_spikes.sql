WITH monthly AS (
    SELECT product_id, month, count(*) AS units, count(*) FILTER (has_refund) AS refunded_units FROM sale GROUP BY ALL
)
SELECT m.*, m.refunded_units / m.units AS refund_rate, sum(other.refunded_units) / sum(other.units) AS usual_rate
FROM monthly m JOIN monthly other ON other.product_id = m.product_id AND other.month <> m.month
GROUP BY ALL
HAVING m.refunded_units >= 2 AND m.refunded_units * sum(other.units) >= 3 * sum(other.refunded_units) * m.units

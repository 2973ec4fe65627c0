SELECT * FROM refund

SELECT sum(price_usd) AS total_revenue, sum(gross_profit_usd) AS total_gross_profit,
    sum(net_revenue_usd) AS total_net_revenue, sum(refund_amount_usd) AS total_refunds,
    abs(coalesce(total_net_revenue, 0) + coalesce(total_refunds, 0) - coalesce(total_revenue, 0)) < 0.01
        AS identity_holds
FROM sale

"""Registry of streaming jobs, keyed by name."""

from tillworks.streaming import fact, line_changes, pageviews, refund_alerts, sales

STREAM_JOBS = {
    "monthly-sales": sales.MONTHLY_SALES_JOB,
    "trending-products": sales.TRENDING_JOB,
    "fact": fact.FACT_JOB,
    "line-changes": line_changes.ORDER_ITEM_CHANGES_JOB,
    "refund-alerts": refund_alerts.REFUND_ALERTS_JOB,
    "pageviews": pageviews.PAGEVIEWS_JOB,
    "visits": pageviews.VISITS_JOB,
}

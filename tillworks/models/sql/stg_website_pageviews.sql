SELECT * FROM raw_website_pageviews

SELECT * FROM silver_web_events

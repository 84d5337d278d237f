SELECT CAST(date_trunc('month', event_date) AS DATE) AS month_date,
       COUNT(DISTINCT customer_id) AS active_customers
FROM usage_events
WHERE event_date IS NOT NULL
GROUP BY 1

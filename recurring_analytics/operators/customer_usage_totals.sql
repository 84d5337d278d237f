SELECT customer_id, CAST(COALESCE(SUM(usage_count), 0) AS BIGINT) AS usage_count
FROM usage_events
WHERE customer_id IS NOT NULL
GROUP BY customer_id

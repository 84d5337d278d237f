SELECT lower(cancellation_reason) AS reason,
       COUNT(*) AS subscriptions,
       COUNT(DISTINCT customer_id) AS customers
FROM subscriptions
WHERE status = 'Cancelled'
GROUP BY 1

SELECT subscription_id, customer_id, plan_id, start_date,
       CASE WHEN end_date > DATE '2024-06-15' THEN NULL ELSE end_date END AS end_date,
       CASE WHEN end_date > DATE '2024-06-15' THEN 'Active' ELSE status END AS status,
       CASE WHEN end_date > DATE '2024-06-15' THEN NULL ELSE cancellation_reason END AS cancellation_reason
FROM subscriptions

SELECT 'subscriptions' AS table_name, 'status' AS column_name, status AS value, COUNT(*) AS rows
FROM subscriptions WHERE status IS NULL OR status NOT IN ('Active', 'Cancelled', 'Paused') GROUP BY status
UNION ALL
SELECT 'payments', 'payment_status', payment_status, COUNT(*)
FROM payments WHERE payment_status IS NULL OR payment_status NOT IN ('Paid', 'Failed', 'Refunded') GROUP BY payment_status
UNION ALL
SELECT 'support_tickets', 'issue_type', issue_type, COUNT(*)
FROM support_tickets WHERE issue_type IS NULL OR issue_type NOT IN ('Billing', 'Technical', 'Feature Request') GROUP BY issue_type
UNION ALL
SELECT 'subscription_plans', 'billing_cycle', billing_cycle, COUNT(*)
FROM subscription_plans WHERE billing_cycle IS NULL OR billing_cycle NOT IN ('Monthly', 'Annual') GROUP BY billing_cycle

SELECT * FROM (
SELECT 'customers' AS table_name, 'customer_id' AS column_name, COUNT(*) FILTER (WHERE length(customer_id) > 50) AS violations, CAST(MAX(length(customer_id)) AS INTEGER) AS max_length FROM customers
UNION ALL SELECT 'customers' AS table_name, 'acquisition_channel' AS column_name, COUNT(*) FILTER (WHERE length(acquisition_channel) > 50) AS violations, CAST(MAX(length(acquisition_channel)) AS INTEGER) AS max_length FROM customers
UNION ALL SELECT 'customers' AS table_name, 'country' AS column_name, COUNT(*) FILTER (WHERE length(country) > 50) AS violations, CAST(MAX(length(country)) AS INTEGER) AS max_length FROM customers
UNION ALL SELECT 'customers' AS table_name, 'industry' AS column_name, COUNT(*) FILTER (WHERE length(industry) > 50) AS violations, CAST(MAX(length(industry)) AS INTEGER) AS max_length FROM customers
UNION ALL SELECT 'subscription_plans' AS table_name, 'plan_name' AS column_name, COUNT(*) FILTER (WHERE length(plan_name) > 50) AS violations, CAST(MAX(length(plan_name)) AS INTEGER) AS max_length FROM subscription_plans
UNION ALL SELECT 'subscription_plans' AS table_name, 'billing_cycle' AS column_name, COUNT(*) FILTER (WHERE length(billing_cycle) > 20) AS violations, CAST(MAX(length(billing_cycle)) AS INTEGER) AS max_length FROM subscription_plans
UNION ALL SELECT 'subscriptions' AS table_name, 'subscription_id' AS column_name, COUNT(*) FILTER (WHERE length(subscription_id) > 50) AS violations, CAST(MAX(length(subscription_id)) AS INTEGER) AS max_length FROM subscriptions
UNION ALL SELECT 'subscriptions' AS table_name, 'customer_id' AS column_name, COUNT(*) FILTER (WHERE length(customer_id) > 50) AS violations, CAST(MAX(length(customer_id)) AS INTEGER) AS max_length FROM subscriptions
UNION ALL SELECT 'subscriptions' AS table_name, 'status' AS column_name, COUNT(*) FILTER (WHERE length(status) > 20) AS violations, CAST(MAX(length(status)) AS INTEGER) AS max_length FROM subscriptions
UNION ALL SELECT 'subscriptions' AS table_name, 'cancellation_reason' AS column_name, COUNT(*) FILTER (WHERE length(cancellation_reason) > 100) AS violations, CAST(MAX(length(cancellation_reason)) AS INTEGER) AS max_length FROM subscriptions
UNION ALL SELECT 'invoices' AS table_name, 'invoice_id' AS column_name, COUNT(*) FILTER (WHERE length(invoice_id) > 50) AS violations, CAST(MAX(length(invoice_id)) AS INTEGER) AS max_length FROM invoices
UNION ALL SELECT 'invoices' AS table_name, 'subscription_id' AS column_name, COUNT(*) FILTER (WHERE length(subscription_id) > 50) AS violations, CAST(MAX(length(subscription_id)) AS INTEGER) AS max_length FROM invoices
UNION ALL SELECT 'payments' AS table_name, 'payment_id' AS column_name, COUNT(*) FILTER (WHERE length(payment_id) > 50) AS violations, CAST(MAX(length(payment_id)) AS INTEGER) AS max_length FROM payments
UNION ALL SELECT 'payments' AS table_name, 'invoice_id' AS column_name, COUNT(*) FILTER (WHERE length(invoice_id) > 50) AS violations, CAST(MAX(length(invoice_id)) AS INTEGER) AS max_length FROM payments
UNION ALL SELECT 'payments' AS table_name, 'payment_status' AS column_name, COUNT(*) FILTER (WHERE length(payment_status) > 20) AS violations, CAST(MAX(length(payment_status)) AS INTEGER) AS max_length FROM payments
UNION ALL SELECT 'usage_events' AS table_name, 'customer_id' AS column_name, COUNT(*) FILTER (WHERE length(customer_id) > 50) AS violations, CAST(MAX(length(customer_id)) AS INTEGER) AS max_length FROM usage_events
UNION ALL SELECT 'usage_events' AS table_name, 'feature_name' AS column_name, COUNT(*) FILTER (WHERE length(feature_name) > 50) AS violations, CAST(MAX(length(feature_name)) AS INTEGER) AS max_length FROM usage_events
UNION ALL SELECT 'support_tickets' AS table_name, 'ticket_id' AS column_name, COUNT(*) FILTER (WHERE length(ticket_id) > 50) AS violations, CAST(MAX(length(ticket_id)) AS INTEGER) AS max_length FROM support_tickets
UNION ALL SELECT 'support_tickets' AS table_name, 'customer_id' AS column_name, COUNT(*) FILTER (WHERE length(customer_id) > 50) AS violations, CAST(MAX(length(customer_id)) AS INTEGER) AS max_length FROM support_tickets
UNION ALL SELECT 'support_tickets' AS table_name, 'issue_type' AS column_name, COUNT(*) FILTER (WHERE length(issue_type) > 50) AS violations, CAST(MAX(length(issue_type)) AS INTEGER) AS max_length FROM support_tickets
) WHERE violations > 0

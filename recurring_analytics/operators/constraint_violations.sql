SELECT 'customers' AS table_name, 'pk_null:customer_id' AS check_name, COUNT(*) FILTER (WHERE customer_id IS NULL) AS violations FROM customers
UNION ALL SELECT 'customers', 'pk_duplicate:customer_id', COUNT(customer_id) - COUNT(DISTINCT customer_id) FROM customers
UNION ALL SELECT 'subscription_plans', 'pk_null:plan_id', COUNT(*) FILTER (WHERE plan_id IS NULL) FROM subscription_plans
UNION ALL SELECT 'subscription_plans', 'pk_duplicate:plan_id', COUNT(plan_id) - COUNT(DISTINCT plan_id) FROM subscription_plans
UNION ALL SELECT 'subscriptions', 'pk_null:subscription_id', COUNT(*) FILTER (WHERE subscription_id IS NULL) FROM subscriptions
UNION ALL SELECT 'subscriptions', 'pk_duplicate:subscription_id', COUNT(subscription_id) - COUNT(DISTINCT subscription_id) FROM subscriptions
UNION ALL SELECT 'invoices', 'pk_null:invoice_id', COUNT(*) FILTER (WHERE invoice_id IS NULL) FROM invoices
UNION ALL SELECT 'invoices', 'pk_duplicate:invoice_id', COUNT(invoice_id) - COUNT(DISTINCT invoice_id) FROM invoices
UNION ALL SELECT 'payments', 'pk_null:payment_id', COUNT(*) FILTER (WHERE payment_id IS NULL) FROM payments
UNION ALL SELECT 'payments', 'pk_duplicate:payment_id', COUNT(payment_id) - COUNT(DISTINCT payment_id) FROM payments
UNION ALL SELECT 'support_tickets', 'pk_null:ticket_id', COUNT(*) FILTER (WHERE ticket_id IS NULL) FROM support_tickets
UNION ALL SELECT 'support_tickets', 'pk_duplicate:ticket_id', COUNT(ticket_id) - COUNT(DISTINCT ticket_id) FROM support_tickets
UNION ALL SELECT 'subscriptions', 'fk_orphan:customer_id', COUNT(*) FROM subscriptions s
    WHERE s.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = s.customer_id)
UNION ALL SELECT 'subscriptions', 'fk_orphan:plan_id', COUNT(*) FROM subscriptions s
    WHERE s.plan_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM subscription_plans p WHERE p.plan_id = s.plan_id)
UNION ALL SELECT 'invoices', 'fk_orphan:subscription_id', COUNT(*) FROM invoices i
    WHERE i.subscription_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.subscription_id = i.subscription_id)
UNION ALL SELECT 'payments', 'fk_orphan:invoice_id', COUNT(*) FROM payments p
    WHERE p.invoice_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM invoices i WHERE i.invoice_id = p.invoice_id)
UNION ALL SELECT 'usage_events', 'fk_orphan:customer_id', COUNT(*) FROM usage_events u
    WHERE u.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = u.customer_id)
UNION ALL SELECT 'support_tickets', 'fk_orphan:customer_id', COUNT(*) FROM support_tickets t
    WHERE t.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = t.customer_id)
UNION ALL SELECT 'customers', 'not_null:signup_date', COUNT(*) FILTER (WHERE signup_date IS NULL) FROM customers
UNION ALL SELECT 'subscriptions', 'not_null:start_date', COUNT(*) FILTER (WHERE start_date IS NULL) FROM subscriptions
UNION ALL SELECT 'invoices', 'not_null:invoice_date', COUNT(*) FILTER (WHERE invoice_date IS NULL) FROM invoices

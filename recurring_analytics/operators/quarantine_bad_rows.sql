WITH cust_keys AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL),
checks AS (
    SELECT 'customers' AS table_name, 'pk_null:customer_id' AS check_name, customer_id AS row_key FROM customers WHERE customer_id IS NULL
    UNION ALL SELECT 'customers', 'pk_duplicate:customer_id', customer_id FROM customers
        WHERE customer_id IN (SELECT customer_id FROM customers GROUP BY customer_id HAVING COUNT(*) > 1)
    UNION ALL SELECT 'customers', 'not_null:signup_date', customer_id FROM customers WHERE signup_date IS NULL
    UNION ALL SELECT 'subscription_plans', 'pk_null:plan_id', CAST(plan_id AS VARCHAR) FROM subscription_plans WHERE plan_id IS NULL
    UNION ALL SELECT 'subscription_plans', 'pk_duplicate:plan_id', CAST(plan_id AS VARCHAR) FROM subscription_plans
        WHERE plan_id IN (SELECT plan_id FROM subscription_plans GROUP BY plan_id HAVING COUNT(*) > 1)
    UNION ALL SELECT 'subscriptions', 'pk_null:subscription_id', subscription_id FROM subscriptions WHERE subscription_id IS NULL
    UNION ALL SELECT 'subscriptions', 'pk_duplicate:subscription_id', subscription_id FROM subscriptions
        WHERE subscription_id IN (SELECT subscription_id FROM subscriptions GROUP BY subscription_id HAVING COUNT(*) > 1)
    UNION ALL SELECT 'subscriptions', 'fk_orphan:customer_id', subscription_id FROM subscriptions
        WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM cust_keys)
    UNION ALL SELECT 'subscriptions', 'fk_orphan:plan_id', subscription_id FROM subscriptions
        WHERE plan_id IS NOT NULL AND plan_id NOT IN (SELECT plan_id FROM subscription_plans WHERE plan_id IS NOT NULL)
    UNION ALL SELECT 'subscriptions', 'not_null:start_date', subscription_id FROM subscriptions WHERE start_date IS NULL
    UNION ALL SELECT 'invoices', 'pk_null:invoice_id', invoice_id FROM invoices WHERE invoice_id IS NULL
    UNION ALL SELECT 'invoices', 'pk_duplicate:invoice_id', invoice_id FROM invoices
        WHERE invoice_id IN (SELECT invoice_id FROM invoices GROUP BY invoice_id HAVING COUNT(*) > 1)
    UNION ALL SELECT 'invoices', 'fk_orphan:subscription_id', invoice_id FROM invoices
        WHERE subscription_id IS NOT NULL
          AND subscription_id NOT IN (SELECT subscription_id FROM subscriptions WHERE subscription_id IS NOT NULL)
    UNION ALL SELECT 'invoices', 'not_null:invoice_date', invoice_id FROM invoices WHERE invoice_date IS NULL
    UNION ALL SELECT 'payments', 'pk_null:payment_id', payment_id FROM payments WHERE payment_id IS NULL
    UNION ALL SELECT 'payments', 'pk_duplicate:payment_id', payment_id FROM payments
        WHERE payment_id IN (SELECT payment_id FROM payments GROUP BY payment_id HAVING COUNT(*) > 1)
    UNION ALL SELECT 'payments', 'fk_orphan:invoice_id', payment_id FROM payments
        WHERE invoice_id IS NOT NULL AND invoice_id NOT IN (SELECT invoice_id FROM invoices WHERE invoice_id IS NOT NULL)
    UNION ALL SELECT 'usage_events', 'fk_orphan:customer_id', CAST(NULL AS VARCHAR) FROM usage_events
        WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM cust_keys)
    UNION ALL SELECT 'support_tickets', 'pk_null:ticket_id', ticket_id FROM support_tickets WHERE ticket_id IS NULL
    UNION ALL SELECT 'support_tickets', 'pk_duplicate:ticket_id', ticket_id FROM support_tickets
        WHERE ticket_id IN (SELECT ticket_id FROM support_tickets GROUP BY ticket_id HAVING COUNT(*) > 1)
    UNION ALL SELECT 'support_tickets', 'fk_orphan:customer_id', ticket_id FROM support_tickets
        WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM cust_keys)
)
SELECT * FROM checks

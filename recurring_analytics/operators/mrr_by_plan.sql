WITH billed AS (
    SELECT CAST(date_trunc('month', i.invoice_date) AS DATE) AS month_date,
           s.plan_id, s.subscription_id, s.customer_id, i.amount
    FROM invoices i JOIN subscriptions s ON s.subscription_id = i.subscription_id
    WHERE i.invoice_date <= DATE '2024-06-15'
), names AS (
    SELECT plan_id, MIN(plan_name) AS plan_name FROM subscription_plans
    WHERE plan_id IS NOT NULL GROUP BY plan_id
)
SELECT b.month_date, b.plan_id, n.plan_name,
       CAST(SUM(b.amount) AS DECIMAL(20,2)) AS revenue,
       COUNT(DISTINCT b.subscription_id) AS subscriptions,
       COUNT(DISTINCT b.customer_id) AS customers
FROM billed b LEFT JOIN names n ON n.plan_id = b.plan_id
GROUP BY 1, 2, 3

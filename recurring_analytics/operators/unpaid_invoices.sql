WITH inv AS (
    SELECT DISTINCT invoice_id, subscription_id, invoice_date, amount
    FROM invoices
    WHERE invoice_date <= DATE '2024-06-15'
), attempts AS (
    SELECT invoice_id,
           SUM(CASE WHEN payment_status = 'Paid' THEN 1 ELSE 0 END) AS paid,
           SUM(CASE WHEN payment_status = 'Failed' THEN 1 ELSE 0 END) AS failed
    FROM payments
    GROUP BY invoice_id
)
SELECT i.invoice_id, i.subscription_id, i.invoice_date, i.amount,
       CAST(COALESCE(a.failed, 0) AS BIGINT) AS failed_attempts,
       CAST(DATE '2024-06-15' - i.invoice_date AS INTEGER) AS days_outstanding
FROM inv i LEFT JOIN attempts a ON a.invoice_id = i.invoice_id
WHERE COALESCE(a.paid, 0) = 0

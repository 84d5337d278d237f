WITH inv AS (
    SELECT DISTINCT invoice_id, invoice_date FROM invoices WHERE invoice_date IS NOT NULL
), flags AS (
    SELECT p.invoice_id,
           bool_or(p.payment_status = 'Failed') AS has_failed,
           bool_or(p.payment_status = 'Paid') AS has_paid
    FROM payments p
    GROUP BY p.invoice_id
), counts AS (
    SELECT CAST(date_trunc('month', i.invoice_date) AS DATE) AS month_date,
           COUNT(DISTINCT i.invoice_id) AS failed_invoices,
           COUNT(DISTINCT CASE WHEN f.has_paid THEN i.invoice_id END) AS recovered_invoices
    FROM inv i JOIN flags f ON f.invoice_id = i.invoice_id
    WHERE f.has_failed
    GROUP BY 1
)
SELECT month_date, failed_invoices, recovered_invoices,
       CAST(CAST((20000 * recovered_invoices + failed_invoices) // (2 * failed_invoices)
                 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS recovery_rate_pct
FROM counts

WITH s AS (
    SELECT subscription_id, plan_id, start_date,
           LEAST(COALESCE(end_date, DATE '2024-06-15'), DATE '2024-06-15') AS stop
    FROM subscriptions
    WHERE start_date IS NOT NULL
), steps AS (
    SELECT subscription_id, plan_id, start_date,
           unnest(generate_series(0, (stop - start_date) // 30)) AS k
    FROM s
    WHERE start_date <= stop
), expected AS (
    SELECT st.subscription_id, CAST(st.start_date + CAST(30 * st.k AS INTEGER) AS DATE) AS invoice_date,
           p.price AS expected_amount
    FROM steps st JOIN subscription_plans p ON p.plan_id = st.plan_id
), billed AS (
    SELECT subscription_id, invoice_date,
           CAST(SUM(amount) AS DECIMAL(20,2)) AS billed_amount, COUNT(*) AS billed_count
    FROM invoices
    WHERE subscription_id IS NOT NULL AND invoice_date <= DATE '2024-06-15'
    GROUP BY subscription_id, invoice_date
)
SELECT COALESCE(e.subscription_id, b.subscription_id) AS subscription_id,
       COALESCE(e.invoice_date, b.invoice_date) AS invoice_date,
       e.expected_amount,
       b.billed_amount,
       CAST(COALESCE(b.billed_count, 0) AS BIGINT) AS billed_count,
       CASE WHEN b.subscription_id IS NULL THEN 'missing'
            WHEN e.subscription_id IS NULL THEN 'unexpected'
            WHEN b.billed_amount IS NULL OR b.billed_amount <> e.expected_amount THEN 'amount_mismatch'
            ELSE 'match' END AS status
FROM expected e
FULL OUTER JOIN billed b
  ON e.subscription_id = b.subscription_id AND e.invoice_date = b.invoice_date

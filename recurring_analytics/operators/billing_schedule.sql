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
)
SELECT st.subscription_id,
       CAST(st.start_date + CAST(30 * st.k AS INTEGER) AS DATE) AS invoice_date,
       p.price AS amount,
       CAST(CASE WHEN p.discount_flag THEN 20.00 ELSE 0.00 END AS DECIMAL(10,2)) AS discount_amount
FROM steps st JOIN subscription_plans p ON p.plan_id = st.plan_id

WITH monthly AS (
    SELECT s.customer_id, CAST(date_trunc('month', i.invoice_date) AS DATE) AS month_date,
           CAST(SUM(i.amount) AS DECIMAL(20,2)) AS current_mrr
    FROM invoices i JOIN subscriptions s ON s.subscription_id = i.subscription_id
    WHERE i.invoice_date <= DATE '2024-06-15'
    GROUP BY 1, 2
), m AS (
    SELECT * FROM monthly WHERE customer_id IS NOT NULL AND current_mrr IS NOT NULL
), base AS (
    SELECT customer_id, month_date AS base_month,
           CAST(month_date + INTERVAL 12 MONTH AS DATE) AS month_date, current_mrr AS starting
    FROM m
), joined AS (
    SELECT b.month_date, b.base_month, b.starting, l.current_mrr AS retained
    FROM base b LEFT JOIN m l ON l.customer_id = b.customer_id AND l.month_date = b.month_date
    WHERE b.month_date <= DATE '2024-06-01'
), agg AS (
    SELECT month_date, base_month,
           COUNT(*) AS base_customers,
           COUNT(retained) AS retained_customers,
           CAST(SUM(starting) AS DECIMAL(30,2)) AS starting_mrr,
           CAST(COALESCE(SUM(retained), 0) AS DECIMAL(30,2)) AS retained_mrr,
           CAST(SUM(LEAST(COALESCE(retained, 0), starting)) AS DECIMAL(30,2)) AS gross_retained_mrr
    FROM joined
    GROUP BY 1, 2
), cents AS (
    SELECT *, CAST(starting_mrr * 100 AS BIGINT) AS s,
           CAST(retained_mrr * 100 AS BIGINT) AS r,
           CAST(gross_retained_mrr * 100 AS BIGINT) AS g
    FROM agg
)
SELECT month_date, base_month, base_customers, retained_customers,
       starting_mrr, retained_mrr, gross_retained_mrr,
       CASE WHEN s > 0 THEN CAST(CAST(sign(r) * ((20000 * abs(r) + s) // (2 * s)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS nrr_pct,
       CASE WHEN s > 0 THEN CAST(CAST(sign(g) * ((20000 * abs(g) + s) // (2 * s)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS grr_pct
FROM cents

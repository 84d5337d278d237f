WITH usage AS (
    SELECT customer_id, CAST(date_trunc('month', event_date) AS DATE) AS month_date,
           CAST(COALESCE(SUM(usage_count), 0) AS BIGINT) AS actions
    FROM usage_events
    WHERE customer_id IS NOT NULL
      AND customer_id IN (SELECT customer_id FROM subscriptions)
    GROUP BY 1, 2
), bound AS (
    SELECT MAX(month_date) AS latest FROM usage WHERE month_date <= DATE '2024-06-01'
), features AS (
    SELECT s.subscription_id, s.customer_id, s.plan_id,
           CAST(DATE '2024-06-15' - s.start_date AS INTEGER) AS tenure_days,
           COALESCE((SELECT u.actions FROM usage u, bound b
                     WHERE u.customer_id = s.customer_id AND u.month_date = b.latest), 0) AS current_usage,
           COALESCE((SELECT u.actions FROM usage u, bound b
                     WHERE u.customer_id = s.customer_id
                       AND u.month_date = CAST(b.latest - INTERVAL 1 MONTH AS DATE)), 0) AS previous_usage
    FROM subscriptions s
    WHERE s.status = 'Active'
)
SELECT subscription_id, customer_id, plan_id, tenure_days,
       CAST(current_usage AS BIGINT) AS current_usage,
       CAST(previous_usage AS BIGINT) AS previous_usage,
       CAST(previous_usage - current_usage AS BIGINT) AS usage_drop,
       CASE WHEN current_usage = 0
              OR previous_usage - current_usage > 15
              OR (previous_usage - current_usage > 5 AND tenure_days < 90) THEN 'High Risk'
            WHEN previous_usage - current_usage > 0 THEN 'Medium Risk'
            ELSE 'Low Risk' END AS risk_level
FROM features

WITH labelled AS (
    SELECT customer_id, signup_date, country,
           trim(regexp_replace(regexp_replace(lower(acquisition_channel), '[_-]', ' ', 'g'), '\s+', ' ', 'g')) AS channel,
           trim(regexp_replace(regexp_replace(lower(industry), '[_-]', ' ', 'g'), '\s+', ' ', 'g')) AS industry
    FROM customers
    WHERE customer_id IS NOT NULL
)
SELECT customer_id,
       MIN(signup_date) AS signup_date,
       CASE WHEN COUNT(DISTINCT channel) = 1 THEN MIN(channel) END AS acquisition_channel,
       CASE WHEN COUNT(DISTINCT country) = 1 THEN MIN(country) END AS country,
       CASE WHEN COUNT(DISTINCT industry) = 1 THEN MIN(industry) END AS industry,
       COUNT(*) AS source_rows
FROM labelled
GROUP BY customer_id

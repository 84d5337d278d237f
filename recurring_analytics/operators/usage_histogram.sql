WITH totals AS (
    SELECT customer_id, CAST(COALESCE(SUM(usage_count), 0) AS DOUBLE) AS v
    FROM usage_events WHERE customer_id IS NOT NULL GROUP BY customer_id
), raw AS (
    SELECT MIN(v) AS lo0, MAX(v) AS hi0, COUNT(*) AS n FROM totals
), bounds AS (
    SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
           CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
    FROM raw WHERE n > 0
), bins AS (
    SELECT unnest(generate_series(1, 30)) AS bin, lo, (hi - lo) / 30.0 AS w FROM bounds
), counts AS (
    SELECT LEAST(CAST(floor((t.v - b.lo) / ((b.hi - b.lo) / 30.0)) AS INTEGER) + 1, 30) AS bin, COUNT(*) AS c
    FROM totals t, bounds b GROUP BY 1
)
SELECT CAST(b.bin AS INTEGER) AS bin, b.lo + (b.bin - 1) * b.w AS lower_edge, b.lo + b.bin * b.w AS upper_edge,
       CAST(COALESCE(c.c, 0) AS BIGINT) AS customer_count
FROM bins b LEFT JOIN counts c ON c.bin = b.bin

WITH totals AS (
    SELECT customer_id, CAST(COALESCE(SUM(usage_count), 0) AS DOUBLE) AS v
    FROM usage_events WHERE customer_id IS NOT NULL GROUP BY customer_id
), params AS (
    SELECT COUNT(*) AS n, MIN(v) AS lo, MAX(v) AS hi,
           stddev_samp(v) * pow(COUNT(*), -0.2) AS h
    FROM totals
    HAVING COUNT(*) >= 2 AND stddev_samp(v) > 0
), grid AS (
    SELECT unnest(generate_series(0, 199)) AS point, n, lo, hi, h FROM params
)
SELECT CAST(g.point AS INTEGER) AS point,
       g.lo + g.point * (g.hi - g.lo) / 199.0 AS x,
       SUM(exp(-pow(g.lo + g.point * (g.hi - g.lo) / 199.0 - t.v, 2) / (2 * g.h * g.h)))
           / (g.n * g.h * sqrt(2 * pi())) AS density,
       SUM(exp(-pow(g.lo + g.point * (g.hi - g.lo) / 199.0 - t.v, 2) / (2 * g.h * g.h)))
           / (g.n * g.h * sqrt(2 * pi())) * g.n * (g.hi - g.lo) / 30.0 AS scaled_count
FROM grid g, totals t
GROUP BY g.point, g.n, g.lo, g.hi, g.h

-- Customer visits: a new visit after more than 30 idle minutes.
WITH r AS (SELECT customer_id, "timestamp" AS ts, revenue, store_id FROM curated
           WHERE customer_id IS NOT NULL AND customer_id <> 'customer_0'),
     g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL
                            OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS s
           FROM r WINDOW w AS (PARTITION BY customer_id ORDER BY ts)),
     n AS (SELECT *, sum(s) OVER (PARTITION BY customer_id ORDER BY ts
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit FROM g)
SELECT customer_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS orders,
       CAST(sum(CAST(revenue AS DECIMAL(38, 8))) AS DOUBLE) AS revenue, count(DISTINCT store_id) AS stores
FROM n GROUP BY customer_id, visit

-- Active customers per first-order week and weeks since.
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('week', CAST(order_date AS DATE)) AS DATE) AS week
           FROM curated WHERE customer_id IS NOT NULL AND customer_id <> 'customer_0'),
     c AS (SELECT customer_id, min(week) AS cohort_week FROM a GROUP BY customer_id),
     s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT strftime(c.cohort_week, '%Y-%m-%d') AS cohort_week,
       CAST((a.week - c.cohort_week) / 7 AS INTEGER) AS weeks_since,
       count(*) AS active, any_value(s.cohort_size) AS cohort_size
FROM a JOIN c USING (customer_id) JOIN s ON s.cohort_week = c.cohort_week
GROUP BY c.cohort_week, a.week

-- Per customer totals, the walk-in account included.
SELECT customer_id, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(CAST(revenue AS DECIMAL(38, 8))) AS DOUBLE) AS revenue,
       min("timestamp") AS first_order, max("timestamp") AS last_order,
       count(DISTINCT store_id) AS stores
FROM curated WHERE customer_id IS NOT NULL GROUP BY customer_id

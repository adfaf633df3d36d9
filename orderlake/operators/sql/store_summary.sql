-- Rows and revenue rounded to cents per store.
SELECT store_id, count(*) AS orders,
       CAST(round(sum(CAST(revenue AS DECIMAL(38, 8))), 2) AS DOUBLE) AS total_revenue
FROM curated GROUP BY store_id
ORDER BY total_revenue DESC NULLS LAST, store_id

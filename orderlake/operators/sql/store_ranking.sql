-- Stores by total revenue, highest first.
SELECT store_id, CAST(sum(CAST(revenue AS DECIMAL(38, 8))) AS DOUBLE) AS total_revenue
FROM curated GROUP BY store_id
ORDER BY total_revenue DESC NULLS LAST, store_id

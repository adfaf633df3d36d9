-- Total revenue per store, summed exactly as decimals.
SELECT store_id, CAST(sum(CAST(revenue AS DECIMAL(38, 8))) AS DOUBLE) AS total_revenue
FROM curated GROUP BY store_id

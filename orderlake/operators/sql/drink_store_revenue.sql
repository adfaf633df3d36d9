-- Orders and revenue of every drink and store pair.
SELECT drink, store_id, count(store_id) AS no_of_orders,
       CAST(sum(CAST(revenue AS DECIMAL(38, 8))) AS DOUBLE) AS total_revenue
FROM curated GROUP BY drink, store_id
ORDER BY total_revenue DESC NULLS LAST, drink, store_id

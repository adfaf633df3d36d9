-- Exact distinct customers per store and date.
SELECT store_id, order_date, count(DISTINCT customer_id) AS customers
FROM curated GROUP BY store_id, order_date

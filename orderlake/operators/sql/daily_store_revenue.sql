-- Orders, distinct customers and revenue per store and date.
SELECT store_id, order_date, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(CAST(revenue AS DECIMAL(38, 8))) AS DOUBLE) AS revenue
FROM curated GROUP BY store_id, order_date

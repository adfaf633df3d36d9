-- Orders, units, revenue, average order value, stores and customers per order date.
SELECT order_date, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(CAST(revenue AS DECIMAL(38, 8))) AS DOUBLE) AS revenue,
       CAST(sum(CAST(revenue AS DECIMAL(38, 8))) AS DOUBLE) / count(revenue) AS avg_order_value,
       count(DISTINCT store_id) AS stores, count(DISTINCT customer_id) AS customers
FROM curated GROUP BY order_date

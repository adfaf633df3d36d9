-- Orders and revenue per sales channel.
SELECT system, count(order_id) AS no_of_orders,
       CAST(sum(CAST(revenue AS DECIMAL(38, 8))) AS DOUBLE) AS total_revenue
FROM curated GROUP BY system
ORDER BY total_revenue DESC NULLS LAST, system

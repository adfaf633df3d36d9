-- Trailing seven-day orders and revenue per store and date.
SELECT d.store_id, d.order_date, sum(w.n) AS orders_7d, CAST(sum(w.rev) AS DOUBLE) AS revenue_7d
FROM (SELECT DISTINCT store_id, order_date FROM curated) d
JOIN (SELECT store_id, CAST(order_date AS DATE) AS day, count(*) AS n,
             sum(CAST(revenue AS DECIMAL(38, 8))) AS rev
      FROM curated GROUP BY store_id, order_date) w
  ON w.store_id = d.store_id
 AND w.day BETWEEN CAST(d.order_date AS DATE) - 6 AND CAST(d.order_date AS DATE)
GROUP BY d.store_id, d.order_date

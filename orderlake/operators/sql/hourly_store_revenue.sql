-- Orders, units and revenue per store, date and hour.
SELECT store_id, order_date, order_hour, count(*) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(CAST(revenue AS DECIMAL(38, 8))) AS DOUBLE) AS revenue
FROM curated GROUP BY store_id, order_date, order_hour

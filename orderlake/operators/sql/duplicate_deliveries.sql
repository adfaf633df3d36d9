-- Order ids landed more than once.
SELECT order_id, count(*) AS copies,
       count(DISTINCT (store_id, system, drink, quantity, price, "timestamp", customer_id, note)) AS versions,
       count(DISTINCT source_file) AS files,
       min(make_timestamp(arrival_year, arrival_month, arrival_day, arrival_hour, 0, 0)) AS first_arrival,
       max(make_timestamp(arrival_year, arrival_month, arrival_day, arrival_hour, 0, 0)) AS last_arrival
FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1

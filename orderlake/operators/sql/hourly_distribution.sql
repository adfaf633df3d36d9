-- Orders with an id per hour of day.
SELECT CAST(hour("timestamp") AS INTEGER) AS hour_of_day, count(order_id) AS no_of_orders
FROM curated GROUP BY 1 ORDER BY no_of_orders DESC, hour_of_day

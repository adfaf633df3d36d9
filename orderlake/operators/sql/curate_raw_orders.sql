-- The curated zone's rows: the eleven curated columns of every kept raw row.
SELECT order_id, store_id, system, drink, quantity, price, revenue, customer_id, "timestamp",
       order_date, order_hour
FROM curated

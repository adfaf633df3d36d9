-- Incremental curation ends with exactly the rows of a full curation.
SELECT order_id, store_id, system, drink, quantity, price, revenue, customer_id, "timestamp",
       order_date, order_hour
FROM curated

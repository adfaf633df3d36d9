-- The serving table after a full reload: nine columns, order time renamed.
SELECT order_id, store_id, system, drink, quantity, price, revenue, customer_id, "timestamp" AS order_ts
FROM curated

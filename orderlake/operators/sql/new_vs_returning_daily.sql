-- Customers seen per date, and those seen for the first time.
WITH v AS (SELECT DISTINCT customer_id, order_date FROM curated
           WHERE customer_id IS NOT NULL AND customer_id <> 'customer_0'),
     f AS (SELECT customer_id, min(order_date) AS first_date FROM v GROUP BY customer_id)
SELECT v.order_date, count(*) AS customers,
       count(*) FILTER (WHERE v.order_date = f.first_date) AS new_customers,
       count(*) - count(*) FILTER (WHERE v.order_date = f.first_date) AS returning_customers
FROM v JOIN f USING (customer_id) GROUP BY v.order_date

-- Orders per drink with the sum of unit prices.
SELECT drink, count(order_id) AS no_of_orders,
       CAST(sum(CAST(price AS DECIMAL(38, 8))) AS DOUBLE) AS total_price
FROM curated GROUP BY drink
ORDER BY no_of_orders DESC, drink NULLS LAST

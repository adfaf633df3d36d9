-- Total revenue per drink.
SELECT drink, CAST(sum(CAST(revenue AS DECIMAL(38, 8))) AS DOUBLE) AS total_revenue
FROM curated GROUP BY drink

-- Revenue by store and drink with store subtotals and a grand total.
SELECT CAST(2 - grouping(store_id) - grouping(drink) AS INTEGER) AS level, store_id, drink,
       count(*) AS orders, CAST(sum(CAST(revenue AS DECIMAL(38, 8))) AS DOUBLE) AS revenue
FROM curated GROUP BY ROLLUP (store_id, drink)

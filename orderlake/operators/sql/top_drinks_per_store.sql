-- The three highest-revenue drinks of each store, ties kept.
SELECT store_id, drink, CAST(rnk AS INTEGER) AS rank, orders, revenue FROM (
  SELECT *, rank() OVER (PARTITION BY store_id ORDER BY revenue DESC NULLS LAST) AS rnk FROM (
    SELECT store_id, drink, count(*) AS orders,
           CAST(sum(CAST(revenue AS DECIMAL(38, 8))) AS DOUBLE) AS revenue
    FROM curated WHERE drink IS NOT NULL GROUP BY store_id, drink))
WHERE rnk <= 3

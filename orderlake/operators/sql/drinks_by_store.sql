-- Rows per store and drink.
SELECT store_id, drink, count(*) AS times_ordered
FROM curated GROUP BY store_id, drink
ORDER BY times_ordered DESC, store_id, drink NULLS LAST

-- All rows per hour of day.
SELECT CAST(hour("timestamp") AS INTEGER) AS hour, count(*) AS orders
FROM curated GROUP BY 1 ORDER BY orders DESC, hour

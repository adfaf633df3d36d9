-- Orders and units per drink and hour of day.
SELECT drink, CAST(hour("timestamp") AS INTEGER) AS hour, count(*) AS orders,
       CAST(sum(quantity) AS BIGINT) AS units
FROM curated GROUP BY 1, 2

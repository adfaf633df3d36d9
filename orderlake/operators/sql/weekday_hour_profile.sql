-- Average orders per ISO weekday and hour over dates with that weekday.
SELECT c.weekday, c.hour, c.orders, d.days, c.orders / d.days AS avg_orders
FROM (SELECT CAST(isodow("timestamp") AS INTEGER) AS weekday, CAST(hour("timestamp") AS INTEGER) AS hour,
             count(*) AS orders FROM curated GROUP BY 1, 2) c
JOIN (SELECT CAST(isodow(CAST(order_date AS DATE)) AS INTEGER) AS weekday, count(DISTINCT order_date) AS days
      FROM curated GROUP BY 1) d ON c.weekday = d.weekday

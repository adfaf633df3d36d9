-- Late, very late and early orders per order date, and the worst lag.
WITH l AS (
  SELECT order_date,
         CAST(floor((epoch_us(make_timestamp(arrival_year, arrival_month, arrival_day, arrival_hour, 0, 0)
                              + INTERVAL 1 HOUR + INTERVAL 330 MINUTE) - epoch_us("timestamp"))
                    / 3600000000.0) AS BIGINT) AS lag_hours
  FROM curated)
SELECT order_date, count(*) AS orders,
       count(*) FILTER (WHERE lag_hours >= 2) AS late_orders,
       count(*) FILTER (WHERE lag_hours >= 72) AS very_late_orders,
       count(*) FILTER (WHERE lag_hours < 0) AS early_orders,
       max(lag_hours) AS max_lag_hours
FROM l GROUP BY order_date

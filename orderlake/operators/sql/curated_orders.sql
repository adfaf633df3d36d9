-- Curated order rows: the kept rows of parsed (raw_orders with parsed time),
-- with revenue rounded half-up to cents on the decimal text of
-- quantity x price, and date and hour labels.
SELECT
  order_id, store_id, system, drink, quantity, price,
  CAST(round(coalesce(try_cast(CAST(quantity * price AS VARCHAR) AS DECIMAL(38, 10)),
                      quantity * price), 2) AS DOUBLE) AS revenue,
  customer_id,
  ts AS "timestamp",
  strftime(ts, '%Y-%m-%d') AS order_date,
  strftime(ts, '%H') AS order_hour,
  arrival_year, arrival_month, arrival_day, arrival_hour, source_file
FROM parsed
WHERE order_id IS NOT NULL AND store_id IS NOT NULL AND price >= 0 AND ts IS NOT NULL

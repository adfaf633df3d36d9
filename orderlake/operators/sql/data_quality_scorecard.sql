-- Defect counts per raw arrival date.
WITH p AS (SELECT *, printf('%04d-%02d-%02d', arrival_year, arrival_month, arrival_day) AS arrival_date FROM parsed),
     d AS (SELECT arrival_date, count(*) AS distinct_rows
           FROM (SELECT DISTINCT * EXCLUDE (ts) FROM p) GROUP BY arrival_date)
SELECT p.arrival_date, count(*) AS rows,
       count(*) FILTER (WHERE order_id IS NULL) AS null_order_id,
       count(*) FILTER (WHERE store_id IS NULL) AS null_store_id,
       count(*) FILTER (WHERE order_id = '' OR store_id = '') AS empty_ids,
       count(*) FILTER (WHERE price IS NULL OR price < 0) AS bad_price,
       count(*) FILTER (WHERE ts IS NULL) AS bad_timestamp,
       count(*) FILTER (WHERE quantity IS NULL OR quantity < 1 OR quantity > 50) AS bad_quantity,
       count(*) FILTER (WHERE order_id IS NULL OR store_id IS NULL OR price IS NULL OR price < 0
                        OR ts IS NULL) AS rejected,
       count(*) - any_value(d.distinct_rows) AS repeated
FROM p JOIN d USING (arrival_date) GROUP BY p.arrival_date

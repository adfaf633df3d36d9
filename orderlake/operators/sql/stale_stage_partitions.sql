-- Stage partitions with files of more than one write.
WITH f AS (
  SELECT regexp_extract(object_key, 'order_date=([^/]*)', 1) AS order_date,
         regexp_extract(object_key, 'order_hour=([^/]*)', 1) AS order_hour, size_bytes, last_modified
  FROM zone_objects
  WHERE starts_with(object_key, 'stage/orders/') AND suffix(object_key, '.parquet')
    AND NOT contains(object_key, '/_temporary/')
    AND contains(object_key, 'order_date=') AND contains(object_key, 'order_hour='))
SELECT order_date, order_hour, count(DISTINCT last_modified) AS runs, count(*) AS files,
       sum(size_bytes) AS total_bytes, max(last_modified) AS latest_run
FROM f GROUP BY order_date, order_hour HAVING count(DISTINCT last_modified) > 1

-- Parquet files under the stage prefix, with their partition values.
SELECT object_key,
       CASE WHEN contains(object_key, 'order_date=') THEN regexp_extract(object_key, 'order_date=([^/]*)', 1) END AS order_date,
       CASE WHEN contains(object_key, 'order_hour=') THEN regexp_extract(object_key, 'order_hour=([^/]*)', 1) END AS order_hour,
       size_bytes, last_modified
FROM zone_objects WHERE starts_with(object_key, 'stage/orders/') AND suffix(object_key, '.parquet')

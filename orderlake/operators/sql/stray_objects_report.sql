-- Objects that are neither raw data files nor stage Parquet files.
SELECT object_key,
       CASE WHEN suffix(object_key, '/') THEN 'folder_marker'
            WHEN contains(object_key, '/_temporary/') THEN 'temporary'
            WHEN suffix(object_key, '.crc') THEN 'checksum'
            WHEN size_bytes = 0 THEN 'empty_file' ELSE 'other' END AS kind,
       size_bytes, last_modified
FROM zone_objects
WHERE NOT (starts_with(object_key, 'raw/orders/') AND suffix(object_key, '.json') AND size_bytes > 0)
  AND NOT (starts_with(object_key, 'stage/orders/') AND suffix(object_key, '.parquet')
           AND NOT contains(object_key, '/_temporary/'))

-- Non-empty raw JSON data files in the bucket listing.
SELECT count(*) AS data_files FROM zone_objects
WHERE starts_with(object_key, 'raw/orders/') AND suffix(object_key, '.json') AND size_bytes > 0

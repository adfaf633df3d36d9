-- Files, bytes and write times per raw arrival-hour folder.
WITH o AS (
  SELECT regexp_extract(object_key, '^raw/orders/YEAR=([^/]*)/MONTH=([^/]*)/DAY=([^/]*)/HOUR=([^/]*)/(.+)$',
                        ['y', 'm', 'd', 'h', 'name']) AS k, size_bytes, last_modified
  FROM zone_objects
  WHERE regexp_matches(object_key, '^raw/orders/YEAR=([^/]*)/MONTH=([^/]*)/DAY=([^/]*)/HOUR=([^/]*)/(.+)$')
    AND NOT suffix(object_key, '/'))
SELECT try_cast(k.y AS INTEGER) AS arrival_year, try_cast(k.m AS INTEGER) AS arrival_month,
       try_cast(k.d AS INTEGER) AS arrival_day, try_cast(k.h AS INTEGER) AS arrival_hour,
       count(*) FILTER (WHERE suffix(k.name, '.json') AND size_bytes > 0) AS data_files,
       count(*) FILTER (WHERE size_bytes = 0) AS empty_files,
       sum(size_bytes) AS total_bytes, min(last_modified) AS first_modified, max(last_modified) AS last_modified
FROM o GROUP BY 1, 2, 3, 4

-- Records per top-level field and JSON type, and contract fields missing from records.
WITH l AS (
  SELECT file_key, line_no,
         CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS t
  FROM raw_order_lines),
ok AS (SELECT file_key, line_no, t FROM l WHERE json_valid(t)),
recs AS (
  SELECT file_key, line_no, 0 AS element, t AS obj FROM ok WHERE json_type(t) = 'OBJECT'
  UNION ALL
  SELECT file_key, line_no, element, obj FROM (
    SELECT file_key, line_no, unnest(json_extract(t, '$[*]')) AS obj,
           generate_subscripts(json_extract(t, '$[*]'), 1) AS element
    FROM ok WHERE json_type(t) = 'ARRAY')
  WHERE json_type(obj) = 'OBJECT')
, fields AS (
  SELECT obj, unnest(json_keys(obj)) AS field FROM recs),
typed AS (
  SELECT field,
         CASE json_type(obj, '$."' || replace(field, '"', '\"') || '"')
              WHEN 'VARCHAR' THEN 'string' WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer'
              WHEN 'DOUBLE' THEN 'number' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
              WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
  FROM fields),
missing AS (
  SELECT f AS field, 'missing' AS json_type
  FROM recs, unnest(['order_id', 'store_id', 'system', 'drink', 'quantity', 'price', 'timestamp', 'customer_id']) AS u(f)
  WHERE NOT list_contains(json_keys(obj), f))
SELECT field, json_type, count(*) AS records FROM (SELECT * FROM typed UNION ALL SELECT * FROM missing)
GROUP BY field, json_type

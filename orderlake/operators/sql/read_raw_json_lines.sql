-- Typed order records of raw JSON lines and one-line arrays; wrong JSON types read as null.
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
SELECT file_key, line_no, CAST(element AS INTEGER) AS element,
  CASE WHEN json_type(obj, '$.order_id') = 'VARCHAR' THEN json_extract_string(obj, '$.order_id') END AS order_id,
  CASE WHEN json_type(obj, '$.store_id') = 'VARCHAR' THEN json_extract_string(obj, '$.store_id') END AS store_id,
  CASE WHEN json_type(obj, '$.system') = 'VARCHAR' THEN json_extract_string(obj, '$.system') END AS system,
  CASE WHEN json_type(obj, '$.drink') = 'VARCHAR' THEN json_extract_string(obj, '$.drink') END AS drink,
  CASE WHEN json_type(obj, '$.quantity') IN ('UBIGINT', 'BIGINT')
        AND try_cast(json_extract_string(obj, '$.quantity') AS BIGINT) BETWEEN -2147483648 AND 2147483647
       THEN CAST(json_extract_string(obj, '$.quantity') AS INTEGER) END AS quantity,
  CASE WHEN json_type(obj, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
       THEN CAST(json_extract_string(obj, '$.price') AS DOUBLE) END AS price,
  CASE WHEN json_type(obj, '$.timestamp') = 'VARCHAR' THEN json_extract_string(obj, '$.timestamp') END AS "timestamp",
  CASE WHEN json_type(obj, '$.customer_id') = 'VARCHAR' THEN json_extract_string(obj, '$.customer_id') END AS customer_id
FROM recs

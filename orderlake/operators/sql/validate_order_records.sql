-- Each raw JSON record checked against the contract, naming the failing fields in order.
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
, checked AS (
  SELECT file_key, line_no, CAST(element AS INTEGER) AS element, list_filter([
    CASE WHEN coalesce(json_type(obj, '$.order_id') = 'VARCHAR', false) THEN NULL ELSE 'order_id' END,
    CASE WHEN coalesce(json_type(obj, '$.store_id') = 'VARCHAR', false) THEN NULL ELSE 'store_id' END,
    CASE WHEN coalesce(json_type(obj, '$.system') = 'VARCHAR', false) THEN NULL ELSE 'system' END,
    CASE WHEN coalesce(json_type(obj, '$.drink') = 'VARCHAR', false) THEN NULL ELSE 'drink' END,
    CASE WHEN coalesce(json_type(obj, '$.quantity') IN ('UBIGINT', 'BIGINT')
                       AND try_cast(json_extract_string(obj, '$.quantity') AS BIGINT)
                           BETWEEN -2147483648 AND 2147483647, false) THEN NULL ELSE 'quantity' END,
    CASE WHEN coalesce(json_type(obj, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false) THEN NULL ELSE 'price' END,
    CASE WHEN coalesce(json_type(obj, '$.timestamp') = 'VARCHAR', false) THEN NULL ELSE 'timestamp' END,
    CASE WHEN coalesce(json_type(obj, '$.customer_id') = 'VARCHAR', false) THEN NULL ELSE 'customer_id' END
  ], lambda x: x IS NOT NULL) AS bad_fields
  FROM recs)
SELECT file_key, line_no, element, len(bad_fields) = 0 AS valid, bad_fields FROM checked

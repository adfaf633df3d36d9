-- raw_orders with ts, the parsed order time (null when the text does not
-- name a real time in the accepted ISO forms).
SELECT *,
  CASE WHEN regexp_full_match("timestamp",
              '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
  THEN try_cast(replace(regexp_replace("timestamp", '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP)
       - CASE WHEN regexp_matches("timestamp", '[+-]\d{2}:\d{2}$')
              THEN (CASE WHEN substr("timestamp", -6, 1) = '-' THEN -1 ELSE 1 END)
                   * (CAST(substr("timestamp", -5, 2) AS INTEGER) * 60
                      + CAST(substr("timestamp", -2, 2) AS INTEGER)) * INTERVAL 1 MINUTE
              ELSE INTERVAL 0 MINUTE END
  END AS ts
FROM raw_orders

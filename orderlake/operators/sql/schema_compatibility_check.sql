-- Each registered schema version against the latest earlier version of its subject.
WITH f AS (
  SELECT subject, version, json_extract_string(e, '$.name') AS name,
         CAST(json_extract(e, '$.type') AS VARCHAR) AS type, json_exists(e, '$.default') AS has_default
  FROM (SELECT subject, version, unnest(CAST(json_extract(schema_text, '$.fields') AS JSON[])) AS e
        FROM contract_schemas WHERE json_type(schema_text) = 'OBJECT')),
v AS (
  SELECT subject, version, list(name) AS names, list(struct_pack(name := name, type := type, d := has_default)) AS fs
  FROM f GROUP BY subject, version),
p AS (
  SELECT subject, version, names, fs,
         lag(version) OVER (PARTITION BY subject ORDER BY version) AS previous_version,
         lag(names) OVER (PARTITION BY subject ORDER BY version) AS old_names,
         lag(fs) OVER (PARTITION BY subject ORDER BY version) AS old_fs
  FROM v)
SELECT subject, CAST(version AS INTEGER) AS version, CAST(previous_version AS INTEGER) AS previous_version,
       list_sort(list_filter(names, lambda x: NOT list_contains(old_names, x))) AS added_fields,
       list_sort(list_filter(old_names, lambda x: NOT list_contains(names, x))) AS removed_fields,
       list_bool_and(list_transform(fs, lambda x: CASE WHEN list_contains(old_names, x.name)
           THEN len(list_filter(old_fs, lambda y: y.name = x.name AND y.type = x.type)) > 0
           ELSE x.d END)) AS backward_compatible
FROM p WHERE previous_version IS NOT NULL

-- Rows a full reload puts in the serving table: one per curated row.
SELECT count(*) AS row_count FROM curated

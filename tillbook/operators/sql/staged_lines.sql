-- The exported lines that reach staging: sound, first of their record within their file, and with a status.
SELECT * REPLACE (CASE WHEN list_contains(header, 'status') THEN status ELSE 'shipped' END AS status)
FROM ${parsed_lines}
WHERE reason IS NULL
QUALIFY NOT list_contains(header, 'uniq_id') OR line_id = min(line_id) OVER (PARTITION BY file_id, uniq_id)

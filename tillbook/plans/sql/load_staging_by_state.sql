WITH files AS (
    SELECT feed, load_date, kind,
           (SELECT count(*) FROM feed_lines WHERE file_id = file.file_id) AS lines_read,
           (SELECT count(reason) FROM ${parsed_lines} WHERE file_id = file.file_id) AS damaged_lines,
           (SELECT count(*) FROM ${staged_lines} WHERE file_id = file.file_id) AS rows_staged
    FROM feed_files file
),
first_load AS (SELECT sum(rows_staged) > 0 AS fills_staging FROM files WHERE kind = 'snapshot'),
-- Snapshots that stage nothing leave staging empty, so every day takes them again.
loads AS (
    SELECT files.* FROM files, first_load WHERE fills_staging
    UNION ALL
    SELECT files.* REPLACE (load_date + step::INT AS load_date)
    FROM files, first_load, range(8) steps(step)
    WHERE NOT fills_staging AND kind = 'snapshot'
)
SELECT feed, load_date, kind, lines_read, damaged_lines,
       lines_read - damaged_lines - rows_staged AS duplicate_lines, rows_staged
FROM loads

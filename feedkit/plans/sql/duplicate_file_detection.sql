WITH fp AS (
    SELECT file_id, count(*) AS n, string_agg(CAST(line_no AS VARCHAR) || ':' || hex(raw), ',' ORDER BY line_no) AS body
    FROM raw_lines
    WHERE file_id IN (SELECT file_id FROM landed_files)
    GROUP BY file_id
),
groups AS (SELECT n, body, min(file_id) AS original FROM fp GROUP BY n, body)
SELECT fp.file_id, g.original AS original_file_id
FROM fp JOIN groups g ON g.n = fp.n AND g.body = fp.body
WHERE fp.file_id <> g.original

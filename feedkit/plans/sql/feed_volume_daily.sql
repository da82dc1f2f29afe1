SELECT f.import_name,
       CAST(f.landed_at AS DATE) AS landed_day,
       count(*) AS n_files,
       CAST(coalesce(sum(s.n_lines), 0) AS BIGINT) AS n_lines,
       CAST(coalesce(sum(s.n_bytes), 0) AS BIGINT) AS n_bytes
FROM landed_files f
LEFT JOIN (SELECT file_id, count(*) AS n_lines, sum(octet_length(raw)) AS n_bytes FROM raw_lines GROUP BY file_id) s
  ON s.file_id = f.file_id
GROUP BY 1, 2
